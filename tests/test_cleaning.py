"""Cleaning rules on small hand-made rows, including the odd cases."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from dunning.functions.numbers import is_non_negative_amount, to_days, to_money
from dunning.functions.text import clean_text, repair_mojibake
from dunning.operators.cleaning import clean_strings, record_hash_column
from dunning.operators.silver import to_silver

RUN = datetime(2025, 1, 31, 6, 0)


def _clean(spark, values, lower=False):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(clean_text(F.col("v"), lower)).collect()]


def test_mojibake_repaired_once_and_only_when_possible(spark):
    # mis-decoded text made up for the test
    assert _clean(spark, ["CafÃ©", "Café", "lâ€™eau", None]) == ["Café", "Café", "lâ€™eau", None]


def test_mojibake_round_trip_of_any_text(spark):
    texts = ["déjà vu", "ÇA", "naïve façade", "plain ascii", "€ sign"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    broken = df.select("t", F.decode(F.encode("t", "UTF-8"), "ISO-8859-1").alias("b"))
    back = broken.select("t", repair_mojibake(F.col("b")).alias("r")).collect()
    assert all(r["t"] == r["r"] for r in back)


def test_spaces_and_junk_suffix(spark):
    assert _clean(spark, [" Le  Roy #@! ", "abc# !", "a#b", "x!!!", "\tkept\t"]) == [
        "Le Roy", "abc#", "a#b", "x", "\tkept\t",
    ]


def test_disguised_nulls(spark):
    assert _clean(spark, ["N/A#", "#@!", " - ", "Na", "Undefined", "null", "", "NONE", "nada"]) == [
        None, None, None, None, None, None, None, None, "nada",
    ]


def test_categorical_columns_lowered_by_name(spark):
    df = spark.createDataFrame([("RÃ©siliÃ©!", "X1", "Refus", " ÉLEVÉ ")], "statut_contrat string, modele_terminal string, resultat string, nom string")
    row = clean_strings(df).collect()[0]
    assert row.asDict() == {"statut_contrat": "résilié", "modele_terminal": "x1", "resultat": "Refus", "nom": "ÉLEVÉ"}


def test_non_string_columns_untouched(spark):
    df = spark.createDataFrame([(1, (" a ", None), date(2024, 1, 1))], "id bigint, adresse struct<rue:string,ville:string>, d date")
    assert clean_strings(df).collect() == df.collect()


def test_amount_and_day_readers(spark):
    df = spark.createDataFrame([("12.345", "12.7"), ("12,50", "1e3"), ("1e3", "abc"), (" 7 ", "-12.7"), (None, None)], "m string, d string")
    rows = df.select(to_money(F.col("m")).cast("string"), to_days(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [("12.35", 12), (None, None), ("1000.00", None), ("7.00", -12), (None, None)]


def test_non_negative_amount_rule(spark):
    values = ["0", "12.5", "-3", "abc", None, "-0.5", "3000000000", "-0.0", "1e400", "NaN"]
    df = spark.createDataFrame([(v,) for v in values], "m string")
    kept = [r[0] for r in df.filter(is_non_negative_amount(F.col("m"))).collect()]
    assert kept == ["0", "12.5", "3000000000", "-0.0", "1e400"]


def test_record_hash_skips_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    hashes = [r[0] for r in df.select(record_hash_column(["x", "y"])).collect()]
    assert hashes[0] == hashes[1]


def _movements(spark, rows):
    return spark.createDataFrame(
        rows, "mouvement_id bigint, client_id string, montant string, eventdate date, depot_ts timestamp_ntz"
    )


def test_silver_drops_test_customers_after_cleaning(spark):
    rows = [
        (1, "9999999", "1", date(2024, 1, 1), datetime(2024, 1, 1, 1)),
        (2, "999999#", "1", date(2024, 1, 1), datetime(2024, 1, 1, 1)),
        (3, None, "1", date(2024, 1, 1), datetime(2024, 1, 1, 1)),
        (4, "99999", "1", date(2024, 1, 1), datetime(2024, 1, 1, 1)),
    ]
    out = to_silver(_movements(spark, rows), "mouvements_financiers", RUN).collect()
    assert [r["mouvement_id"] for r in out] == [4]


def test_silver_keeps_newest_version_and_one_null_key(spark):
    rows = [
        (1, "5", "10", date(2024, 1, 1), datetime(2024, 1, 1, 9)),
        (1, "5", "20", date(2024, 2, 1), datetime(2024, 2, 1, 8)),
        (1, "5", "30", date(2024, 2, 1), datetime(2024, 2, 1, 7)),
        (None, "6", "1", date(2024, 1, 1), datetime(2024, 1, 1, 1)),
        (None, "7", "2", date(2024, 1, 2), datetime(2024, 1, 2, 1)),
        (2, "8", "-3", date(2024, 1, 1), datetime(2024, 1, 1, 1)),
        (3, "8", "abc", date(2024, 1, 1), datetime(2024, 1, 1, 1)),
    ]
    out = {r["mouvement_id"]: r for r in to_silver(_movements(spark, rows), "mouvements_financiers", RUN).collect()}
    assert set(out) == {1, None}
    assert out[1]["montant"] == "20"
    assert out[None]["client_id"] == "7"
    assert out[1]["eventdate"] == "2025-01-31" and out[1]["source"] == "api_externe"


def test_a_final_newline_is_not_part_of_a_numeral_and_length_counts_characters(spark):
    from pyspark.sql import functions as F

    from dunning.functions.numbers import to_days, to_money
    from dunning.functions.text import nullify_placeholders

    df = spark.createDataFrame([("12\n", "undef\u0131ned")], "n string, t string")
    row = df.select(to_money(F.col("n")), to_days(F.col("n")), nullify_placeholders(F.col("t"))).first()
    assert tuple(row) == (None, None, None)
