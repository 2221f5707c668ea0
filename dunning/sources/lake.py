"""Parquet sources and sinks of the silver and gold layers.

Silver tables live at ``<root>/silver/<table>/`` partitioned by their run date
``eventdate``; marts at ``<root>/<mart>/``, five of them partitioned by a label.
Writes replace the whole table (static overwrite), so a job that stopped
part-way is repaired by running it again.  Reads give the schema back exactly
as written: partition values are read as text, not re-inferred.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dunning import specs

# Published schemas of the marts, in column order.
GOLD_SCHEMAS: dict[str, str] = {
    specs.GOLD_RECOVERY: (
        "id_client bigint, nom_client string, prenom string, categorie_client string, "
        "statut_recouvrement string, score_risque bigint, montant_du decimal(28,2), nb_factures bigint, "
        "date_echeance string, montant_recouvre decimal(28,2), montant_impaye_total decimal(28,2), "
        "jours_retard_max int, montant_dette_total decimal(28,2), nb_dossiers bigint, "
        "taux_recouvrement decimal(35,2), niveau_risque_calcule string, eventdate string"
    ),
    specs.GOLD_REMINDERS: (
        "id_client bigint, nb_relances_total bigint, nb_paiements_suite_relance bigint, nb_promesses bigint, "
        "nb_sans_suite bigint, nb_refus bigint, taux_efficacite_relance double, eventdate string, "
        "efficacite_categorie string"
    ),
    specs.GOLD_DISPUTES: (
        "id_client bigint, nb_litiges_total bigint, nb_litiges_ouverts bigint, nb_litiges_en_cours bigint, "
        "nb_litiges_clotures bigint, eventdate string, a_litige_actif string"
    ),
    specs.GOLD_CONTRACTS: (
        "id_client bigint, nb_contrats_total bigint, nb_contrats_actifs bigint, nb_contrats_resilies bigint, "
        "nb_contrats_suspendus bigint, statut_global string, eventdate string"
    ),
    specs.GOLD_AGING: (
        "bucket_anciennete string, nb_impayes bigint, montant_total decimal(28,2), "
        "nb_clients_concernes bigint, eventdate string"
    ),
    specs.GOLD_AGENCIES: (
        "agence_recouvrement string, nb_dossiers bigint, montant_dette_total decimal(28,2), "
        "montant_recouvre_total decimal(38,2), nb_clients bigint, taux_recouvrement_agence decimal(35,2), "
        "eventdate string"
    ),
    specs.GOLD_KPIS: (
        "nb_clients_total bigint, montant_du_total decimal(38,2), montant_recouvre_total decimal(38,2), "
        "nb_clients_critique bigint, nb_clients_eleve bigint, nb_litiges_ouverts_total bigint, "
        "nb_clients_churn bigint, taux_recouvrement_global decimal(35,2), eventdate string, "
        "date_generation timestamp"
    ),
}

# The label column each mart is partitioned by (None: unpartitioned).
GOLD_PARTITIONS: dict[str, str | None] = {
    specs.GOLD_RECOVERY: "categorie_client",
    specs.GOLD_REMINDERS: "efficacite_categorie",
    specs.GOLD_DISPUTES: "a_litige_actif",
    specs.GOLD_CONTRACTS: "statut_global",
    specs.GOLD_AGING: "bucket_anciennete",
    specs.GOLD_AGENCIES: None,
    specs.GOLD_KPIS: None,
}


def silver_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/silver/{table}"


def gold_path(root: str, mart: str) -> str:
    return f"{root.rstrip('/')}/{mart}"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | str | None = None) -> None:
    """Replace the table at ``path`` with ``df`` as Snappy Parquet."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def silver_parquet_sink(df: DataFrame, root: str, table: str) -> None:
    """Replace a silver table, partitioned by its run date ``eventdate``."""
    write_parquet(df, silver_path(root, table), "eventdate")


def gold_parquet_sink(df: DataFrame, root: str, mart: str) -> None:
    """Replace a mart, partitioned by its label column where it has one."""
    write_parquet(df, gold_path(root, mart), GOLD_PARTITIONS.get(mart))


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, an empty or missing table reads as
    an empty DataFrame instead of failing."""
    if schema is None:
        return spark.read.parquet(path)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def silver_parquet_scan(spark: SparkSession, root: str, table: str, schema: StructType | str | None = None) -> DataFrame:
    """Read one silver table with its columns in written order and ``eventdate``
    as ``yyyy-MM-dd`` text."""
    if schema is not None:
        df = read_parquet(spark, silver_path(root, table), schema)
    else:
        df = (
            spark.read.option("basePath", silver_path(root, table))
            .parquet(silver_path(root, table))
        )
    df = df.withColumn("eventdate", F.col("eventdate").cast("string"))
    front = [c for c in df.columns if c not in ("eventdate", specs.RECORD_ID)]
    tail = ["eventdate"] + ([specs.RECORD_ID] if specs.RECORD_ID in df.columns else [])
    return df.select(*front, *tail)


def gold_parquet_scan(spark: SparkSession, root: str, mart: str) -> DataFrame:
    """Read one mart back with its published schema and column order."""
    schema = StructType.fromDDL(GOLD_SCHEMAS[mart])
    df = read_parquet(spark, gold_path(root, mart), schema)
    return df.select(*schema.fieldNames())


def feed_table_path(folder: str, table: str) -> str:
    """Path of one raw feed table stored as ``<folder>/<table>.parquet``."""
    return os.path.join(folder, f"{table}.parquet")
