"""tessera: everyday data work on Spark.

Loading CSV, JSON Lines and text into warehouse tables and views; filtering, joining,
aggregating and ranking them; a sales ETL with revenue reports; word counts; retail and
web-access-log analysis; and bulk puts, deletes and scans over sparse wide-column data
(products, sensors, messages).  Every job is a DataFrame/SQL plan that Spark optimizes and
distributes; the only service needed is Spark itself.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
