"""Column functions shared by the jobs: tokens, UTC time text, exact money, UTF-8 checks."""
