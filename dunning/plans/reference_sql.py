"""Reference SQL for the packaged queries, written for DuckDB.

Each ``sql/<query>.sql`` file states what one query of ``dunning.plans.queries``
returns, over the raw feed tables registered as views under their own names.
Mart and rollup files read silver tables as ``silver_<feed>``; ``reference_sql``
prefixes the silver definitions they use, so every returned statement reads
raw feeds only.
"""

from __future__ import annotations

import re
from pathlib import Path

from dunning import specs

SQL_DIR = Path(__file__).with_name("sql")
_SILVER_REF = re.compile(r"\bsilver_(" + "|".join(specs.FEED_NAMES) + r")\b")

# Published tables that reference SQL may read, and the query that builds each.
MART_QUERIES = {
    specs.GOLD_RECOVERY: "customer_recovery",
    specs.GOLD_REMINDERS: "reminder_effectiveness",
    specs.GOLD_DISPUTES: "dispute_summary",
    specs.GOLD_CONTRACTS: "contract_churn",
    specs.GOLD_AGING: "arrears_aging",
    specs.GOLD_AGENCIES: "agency_performance",
    specs.GOLD_KPIS: "global_kpis",
    "api_ingest_report": "api_ingest_to_bronze",
}


def sql_text(name: str, folder: Path = SQL_DIR) -> str:
    """The text of one SQL file, without its trailing newline."""
    return (folder / f"{name}.sql").read_text(encoding="utf-8").rstrip()


def available(folder: Path = SQL_DIR) -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in folder.glob("*.sql"))


def compose(body: str) -> str:
    """Prefix a statement with the silver and mart definitions it reads."""
    marts = [m for m in MART_QUERIES if re.search(rf"\b{m}\b", body)]
    mart_sql = {m: sql_text(MART_QUERIES[m]) for m in marts}
    feeds = sorted(set(_SILVER_REF.findall(body + "".join(mart_sql.values()))))
    ctes = [f"silver_{f} AS (\n{sql_text('silver_' + f)}\n)" for f in feeds]
    ctes += [f"{m} AS (\nSELECT * FROM (\n{mart_sql[m]}\n)\n)" for m in marts]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body}\n)"


def reference_sql(name: str, folder: Path = SQL_DIR) -> str:
    """A standalone statement over the raw feeds for query ``name``."""
    body = sql_text(name, folder)
    if name in {f"silver_{feed}" for feed in specs.FEED_NAMES} and folder == SQL_DIR:
        return body
    return compose(body)
