"""Find credentials in texts and sort out look-alikes with a random forest.

Candidates are long runs of key-like characters with a digit, runs that start like the keys of known services, and
whatever is set as the value of a password, key or token.  The name in ``name=value`` belongs to the words before the candidate.  The forest judges it by
length, changes between kinds of characters, share covered by dictionary words, signs of a path and the words next to it.  It is
trained on labelled findings; ``sample_findings`` builds such a set by placing invented credentials
and common look-alikes (hashes, identifiers, file names, placeholders) among words of real texts and finding them there
as in any other text.

Null and empty texts and empty tables have no findings.  Texts of any length are scanned whole.  Repeated rows are scanned
each on their own.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.sources.tables import read_table

KNOWN_PREFIX = r"(?:A[KS]IA|gh[oprsu]_|github_pat_|[prs]k_(?:live|test)_|sk-|xox[abeoprs]-|AIza|glpat-|npm_)"
#: What follows ``password:``, ``"api_key": "``, ``token=`` or ``Bearer``, up to a space, quote or comma.
SET_VALUE = (r"(?<=[\s:=\"'])(?<=(?i:passw(?:or)?d|passphrase|pwd|secret|token|key|credentials?|auth|login)[\"']?\s{0,2}[:=]\s{0,2}[\"']?|(?i:bearer)\s)"
             r"[^\s\"'`<>,;:=][^\s\"'`<>,;]{4,}[^\s\"'`<>,;.:?)]")
LONG_RUN = rf"(?<![A-Za-z0-9_+/-])(?:(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{{16,}}+|{KNOWN_PREFIX}[A-Za-z0-9_+/-]{{12,}}+)(?:={{1,2}}(?![A-Za-z0-9_+/=-]))?"
CANDIDATE = f"{SET_VALUE}|{LONG_RUN}"
CREDENTIAL_WORDS = r"(?i)(key|token|secret|passw|pwd|credential|auth|bearer|login)\W*\w{0,12}\W*$"
HARMLESS_WORDS = r"(?i)(commit|sha-?\d*|md5|uuid|guid|hash|checksum|digest|version|build|revision|order|session|trace|id)\W*$"
PATH_BEFORE = r"(https?:|[/\\.])\S*$"
PATH_AFTER = r"^(\.[a-z]{2,4}\b|[/\\])"
DICTIONARY = (r"(?i)(example|sample|test|dummy|your|here|change|default|placeholder|insert|replace|public|index|image|file|"
              r"final|draft|report|user|name|data|version|build|release|key|token|secret|password|api)")
BEFORE, AFTER = 40, 12
MASK = "[SECRET]"
#: Labelled findings to train on.
FINDINGS = 8_000
#: With fewer long texts than this, as many invented ones are added as surroundings.
SPARE_TEXTS = 500
FEATURES = ["length", "digits", "capitals", "kind_changes", "case_changes", "variety", "hexadecimal", "dashes", "dictionary",
            "path", "credential_word", "harmless_word", "known_prefix"]


def features(value: Column, before: Column, after: Column) -> dict[str, Column]:
    """What the forest knows about a candidate between two stretches of text."""
    size = F.length(value).cast("double")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    flag = lambda condition: condition.cast("double")
    return {
        "length": size,
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "kind_changes": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"),
        "case_changes": share("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(64.0)),
        "hexadecimal": flag(value.rlike("^[0-9a-f-]+$")),
        "dashes": share("[-_/]"),
        "dictionary": 1 - F.length(F.regexp_replace(value, DICTIONARY, "")) / size,
        "path": flag(before.rlike(PATH_BEFORE) | after.rlike(PATH_AFTER)),
        "credential_word": flag(before.rlike(CREDENTIAL_WORDS)),
        "harmless_word": flag(before.rlike(HARMLESS_WORDS)),
        "known_prefix": flag(value.rlike(f"^{KNOWN_PREFIX}")),
    }


def split_up(text: Column | str) -> tuple[Column, Column]:
    """The candidates in a text, and the stretches before, between and after them."""
    return F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.split(text, CANDIDATE, -1)


def in_context(found: str, between: str) -> Column:
    """The candidates of a text, each with its number, the characters since the last one and its neighbouring words."""
    def finding(value: Column, number: Column) -> Column:
        gap, after = F.get(between, number), F.get(between, number + 1)
        # a name that is a candidate itself still counts as context of its value
        last = F.when(number > 0, F.get(found, number - 1)).otherwise("")
        return F.struct(number.alias("number"), value.alias("value"), F.length(gap).alias("gap"),
                        F.right(F.concat(last, gap), F.lit(BEFORE)).alias("before"), F.left(after, F.lit(AFTER)).alias("after"))

    return F.transform(found, finding)


def invented_texts(spark: SparkSession) -> DataFrame:
    """``SPARE_TEXTS`` texts of meaningless words, for corpora too small to learn from."""
    letters = F.translate(F.sha2(F.col("id").cast("string"), 512), "0123456789", "  aeiolnrs")
    return spark.range(SPARE_TEXTS).select(letters.alias("text"))


def sample_findings(docs: DataFrame, findings: int = FINDINGS) -> DataFrame:
    """``before``, ``value``, ``after`` and ``label`` (1: a credential) for about so many findings.

    All values are invented: they are cut from hashes of the text around them.
    """
    texts = docs.where("length(text) > 60").select("text")
    if texts.limit(SPARE_TEXTS).count() < SPARE_TEXTS:
        texts = texts.unionByName(invented_texts(docs.sparkSession))
    h = F.col("hex")
    mixed = F.translate(F.base64(F.unhex(h)), "+/=", "aB7")
    upper = F.upper(F.translate(F.lower(mixed), "0189", "kxqz"))
    letters = F.translate(upper, "234567", "BCDEFG")
    part = lambda start, size: F.substring(h, start, size)
    digit = lambda at: F.translate(part(at, 1), "abcdef", "123456")
    word = lambda least: F.regexp_extract("t", rf"\p{{L}}{{{least},9}}", 0)
    credentials = [
        ("", F.concat(F.lit("AKIA"), F.substring(upper, 1, 16)), ""),
        ("token = \"", part(1, 40), "\""),
        ("password=", part(1, 18), ""),
        ("api_key: ", F.concat(F.lit("sk_live_"), F.substring(mixed, 1, 24)), ""),
        ("", F.concat(F.lit("ghp_"), F.substring(mixed, 1, 36)), ""),
        ("Authorization: Bearer ", mixed, ""),
        ("client_secret=", F.substring(mixed, 1, 32), ""),
        ("", F.concat(F.lit("AKIA"), F.substring(upper, 9, 16)), "."),
        ("", F.concat(F.lit("AKIA"), F.substring(letters, 1, 16)), ""),
        ("aws_access_key_id=", F.concat(F.lit("AKIA"), F.substring(letters, 5, 16)), ""),
        ("password: ", F.concat(word(4), digit(1), F.lit("secret"), digit(2)), ""),
        ("password=", F.concat(F.initcap(word(4)), digit(1), digit(2), digit(3), F.lit("!")), ""),
        ("\"password\": \"", F.substring(mixed, 1, 12), "\""),
        ("pwd=", F.concat(part(1, 5), F.lit("#"), F.substring(mixed, 1, 4)), ""),
        ("oauth2_client_secret=", part(1, 24), ""),
        ("api_key=", part(1, 32), ""),
    ]
    look_alikes = [
        ("commit ", part(1, 40), ""),
        ("sha256:", h, ""),
        ("id ", F.concat_ws("-", part(1, 8), part(9, 4), part(13, 4), part(17, 4), part(21, 12)), ""),
        ("https://cdn.example.org/img/", part(1, 32), ".png"),
        ("api_key = ", F.concat(F.lit("your-api-key-here-"), part(1, 2), F.lit("0")), ""),
        ("", F.translate(part(1, 16), "abcdef", "123456"), ""),
        ("see ", F.concat(F.lit("final_report_version_2024_"), part(1, 1), F.lit("1")), ".pdf"),
        ("token: ", F.concat(F.lit("example-token-"), F.lit("0000000000")), ""),
        ("password: ", word(6), ""),
        ("key: ", F.concat(word(4), F.lit("-"), word(5)), ""),
        ("token=", F.lit("your_token_here"), ""),
        ("password = ", F.concat(F.lit("config."), word(4), F.lit("_password")), ""),
        ("\"secret\": \"", F.lit("************"), "\""),
        ("sort_key=", F.concat(word(4), F.lit("_at")), ""),
        ("", F.concat(F.lit("ghp_"), F.lit("xxxxxxxxxxxxxxxxxxxxxxxx")), ""),
        ("build=", part(1, 40), ""),
    ]
    kinds = F.array(*[F.struct(F.lit(b).alias("b"), v.alias("value"), F.lit(a).alias("a"), F.lit(float(label)).alias("label"))
                      for label, group in ((1, credentials), (0, look_alikes)) for b, v, a in group])
    number = len(credentials) + len(look_alikes)
    share = F.lit(findings * 8 / number / max(texts.count(), 1))
    few = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 < share).select(F.substring("text", 1, 60).alias("t"))
    rows = few.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(number - 1)))).withColumn("hex", F.sha2(F.concat("t", F.col("n").cast("string")), 256))
    rows = rows.where(F.pmod(F.xxhash64("hex"), F.lit(8)) == 0).withColumn("kind", F.element_at(kinds, F.col("n") + 1))
    text = F.concat(F.substring("t", 1, 30), F.lit(" "), "kind.b", "kind.value", "kind.a", F.lit(" "), F.substring("t", 31, 30))
    found, between = split_up(text)
    rows = rows.select("kind.label", F.col("kind.value").alias("placed"), found.alias("found"), between.alias("between"))
    # the words around may hold candidates too, of which nothing is known
    return (rows.select("label", "placed", F.inline(in_context("found", "between")))
            .where(F.contains("value", "placed") | F.contains("placed", "value")).select("before", "value", "after", "label"))


def train(findings: DataFrame) -> PipelineModel:
    """A forest from labelled findings: ``before``, ``value``, ``after``, ``label`` (1 or 0)."""
    rows = findings.withColumns(features(F.col("value"), F.right("before", F.lit(BEFORE)), F.left("after", F.lit(AFTER))))
    forest = RandomForestClassifier(numTrees=24, maxDepth=7, seed=11, featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows.select("label", *FEATURES))


def candidates(spark: SparkSession, docs: DataFrame, keep: list[str]) -> DataFrame:
    """Rows of ``docs`` with a candidate: ``keep``, ``row``, ``found`` and the stretches of text ``between``."""
    found = docs.where(F.col("text").rlike(CANDIDATE))
    row, hits, between = "scan_row", "scan_found", "scan_between"
    return stored(spark, found.select(
        *[F.col(f"`{c}`") for c in keep], F.monotonically_increasing_id().alias(row),
        split_up("text")[0].alias(hits), split_up("text")[1].alias(between)),
        "secret-candidates")


def judge(hits: DataFrame, forest: PipelineModel, keep: list[str]) -> DataFrame:
    """One row per candidate: ``keep``, its number in the text, start, length, score and ``is_secret``."""
    # cut to the neighbouring words inside the row, so that no finding carries its whole text along
    rows = hits.select(*keep, "scan_row", F.inline(in_context("scan_found", "scan_between")))
    order = Window.partitionBy("scan_row").orderBy("number")
    rows = rows.withColumn("start", F.sum(F.col("gap") + F.length("value")).over(order) - F.length("value"))
    scored = forest.transform(rows.withColumns(features(F.col("value"), F.col("before"), F.col("after"))))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select(*keep, "scan_row", "number", "start", F.length("value").alias("size"), score.alias("score"),
                         (score >= 0.5).alias("is_secret"))


def scan(spark: SparkSession, docs: DataFrame, forest: PipelineModel) -> DataFrame:
    """All candidates of all texts: doc_id, start (characters before it), length, score, is_secret."""
    judged = judge(candidates(spark, docs, ["doc_id"]), forest, ["doc_id"])
    return judged.select("doc_id", "start", F.col("size").alias("length"), "score", "is_secret")


def redact(spark: SparkSession, docs: DataFrame, forest: PipelineModel) -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by ``MASK``; ``n_chars``, if there, follows.

    Other columns may have any name.
    """
    numbered = docs.toDF(*[c if c in ("text", "n_chars") else f"column_{i}" for i, c in enumerate(docs.columns)])
    return _redact(spark, numbered, forest).toDF(*docs.columns)


def _redact(spark: SparkSession, docs: DataFrame, forest: PipelineModel) -> DataFrame:
    hits = candidates(spark, docs, docs.columns)
    secrets = (judge(hits, forest, []).where("is_secret").groupBy("scan_row")
               .agg(F.collect_set("number").alias("scan_secret")))
    masked = F.transform("scan_found", lambda v, i: F.when(F.array_contains("scan_secret", i), F.lit(MASK)).otherwise(v))
    text = F.array_join(F.flatten(F.zip_with("scan_between", masked, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = hits.join(secrets, "scan_row", "left").withColumn("text", F.when(F.col("scan_secret").isNull(), F.col("text")).otherwise(text))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    clean = docs.where(~F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False)))
    return clean.unionByName(changed.select(*docs.columns))


def run_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate in ``documents`` with the forest's verdict."""
    docs = read_table(spark, folder, "documents")
    return scan(spark, docs, train(sample_findings(docs)))
