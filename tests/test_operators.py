"""Test the operators on small DataFrames with special characters in names, nulls and duplicates."""

from __future__ import annotations

from math import nan

import pytest
from pyspark.errors import PySparkException
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.functions import numbers
from tallyhouse.functions.labels import normalize_label
from tallyhouse.functions.periods import parse_period
from tallyhouse.functions.text import WHITESPACE_CHARS
from tallyhouse.operators import aliases, columns, constraints, joins, reshape, rows
from tallyhouse.plans.indicators import unpivot_periods
from tallyhouse.sources.seed import create_seed_table
from tallyhouse.sources.tables import SCHEMAS
from tests.comparing import assert_rows_equal, to_tuples
from tests.made_up import write_table


@pytest.fixture
def wide(spark):
    column_names = ["Bureau n.", "nb_voix_ana_bel", "l'élan, `enfin`", "note"]
    return spark.createDataFrame([("1", 0, None, "x"), ("2", 5, 7, None)], column_names)


def test_whitespace_chars_match_python_isspace():
    assert set(WHITESPACE_CHARS) == {
        char for char in map(chr, range(0x110000)) if char.isspace()
    }


def test_normalize_headers_preserves_accents_and_punctuation(spark):
    df = spark.createDataFrame(
        [(1, 2)], ["\N{NO-BREAK SPACE}Exprimés ", "L'ÉLAN, V2.0"]
    )
    assert columns.normalize_headers(df).columns == ["exprimés", "l'élan, v2.0"]
    assert columns.normalize_headers(df, snake=True).columns == [
        "exprimés",
        "l'élan,_v2.0",
    ]


def test_normalize_headers_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="total"):
        columns.normalize_headers(spark.createDataFrame([(1, 2)], ["Total", " total"]))


def test_projects_and_renames_columns(wide):
    assert columns.project_columns(wide, ["note", "Bureau n."]).columns == [
        "note",
        "Bureau n.",
    ]
    assert (
        columns.project_columns(wide, drop=["note", "absent"]).columns
        == wide.columns[:3]
    )
    assert columns.rename_columns(wide, list("abcd")).columns == list("abcd")
    assert columns.rename_columns(wide, {"note": "n", "absent": "x"}).columns == [
        *wide.columns[:3],
        "n",
    ]


def test_only_allowlist_rule_reorders_columns(wide):
    allowlist_rule = columns.match_allowlist(["note", "absent", "Bureau n.", "note"])
    assert columns.select_columns_by_rule(wide, allowlist_rule).columns == [
        "note",
        "Bureau n.",
    ]
    substring_match_df = columns.select_columns_by_rule(
        wide, columns.match_containing("o")
    )
    assert substring_match_df.columns == ["nb_voix_ana_bel", "note"]


def test_null_literal_has_declared_type(wide):
    result_df = columns.add_literal_columns(
        wide, {"annee": (2014, "int"), "popularite": (None, "double")}
    )
    assert result_df.dtypes[-2:] == [("annee", "int"), ("popularite", "double")]


def test_unpivot_by_prefix_keeps_zeros(wide):
    long_df = reshape.unpivot_by_prefix(wide, ["Bureau n."], "nb_voix_")
    assert_rows_equal(long_df, [("1", "ANA BEL", 0), ("2", "ANA BEL", 5)])


def test_unpivot_casts_mixed_types_to_string_and_keeps_nulls(wide):
    long_df = reshape.unpivot_by_exclusion(wide, [], ["Bureau n.", "nb_voix_ana_bel"])
    label = "L'ÉLAN, `ENFIN`"
    assert_rows_equal(
        long_df, [(label, None), (label, "7"), ("NOTE", "x"), ("NOTE", None)]
    )


def test_unpivot_without_matching_columns_is_empty(wide):
    long_df = reshape.unpivot_by_allowlist(wide, ["note"], ["absent"])
    assert (long_df.columns, long_df.count()) == (["note", "label", "value"], 0)


def test_unpivot_detects_period_columns_by_name(spark):
    wide_df = spark.createDataFrame(
        [("z", 7.5, nan, "8")], ["zone", "2019-t4", "2020-t1", "2031-t2"]
    )
    long_df = reshape.unpivot_periods(wide_df, [], "rate")
    assert_rows_equal(long_df, [(2019, 4, 7.5), (2020, 1, None), (2031, 2, 8.0)])
    assert (
        reshape.unpivot_periods(wide_df.select("zone"), ["zone"], "rate").count() == 0
    )
    with pytest.raises(ValueError, match="sous-total"):
        reshape.unpivot_periods(
            wide_df.withColumnRenamed("zone", "sous-total"), [], "rate"
        )


def test_scalar_parsers(spark):
    df = spark.createDataFrame(
        [("2003-t1",), ("2003-t5",), ("nb_x_nb_é",), (None,)], ["t"]
    )
    actual = to_tuples(
        df.select(*parse_period("t", strict=False), normalize_label("t", "nb_"))
    )
    assert actual == [
        (2003, 1, "2003-T1"),
        (None, None, "2003-T5"),
        (None, None, "X É"),
        (None,) * 3,
    ]
    assert to_tuples(
        df.filter("t IS NULL OR t LIKE '%1'").select(*parse_period("t"))
    ) == [(2003, 1), (None, None)]
    with pytest.raises(PySparkException, match="Malformed period: 2003-t5"):
        df.filter("t LIKE '2%'").select(*parse_period("t")).collect()


def test_unpivot_includes_quarters_from_all_part_files(spark, tmp_path):
    table_dir = tmp_path / "unemployment_wide.parquet"
    table_dir.mkdir()

    def write_part_and_unpivot(name, quarter):
        write_table(
            table_dir,
            name,
            [{"ze2020": name, quarter: 1.0}],
            f"ze2020 string, libze2020 string, {quarter} double",
        )
        return unpivot_periods(spark, str(tmp_path)).drop("libze2020").dropna()

    write_part_and_unpivot("a", "a2025_t4")
    assert_rows_equal(
        write_part_and_unpivot("b", "a2026_t1"),
        [("a", 2025, 4, 1.0), ("b", 2026, 1, 1.0)],
    )
    with pytest.raises(ValueError, match="a2026_tII"):
        write_part_and_unpivot("c", "a2026_tII")


def test_rounding_is_half_away_from_zero_and_exact(spark):
    cases = {
        "230.0": 230,
        "2.5": 3,
        "-2.5": -3,
        "0.49999999999999999999": 0,
        "1e3": None,
        "9" * 50: None,
    }
    df = spark.createDataFrame(list(zip(cases)), ["t"])
    assert to_tuples(df.select("t", numbers.text_to_int(F.col("t")))) == list(
        cases.items()
    )


def test_drops_null_and_duplicate_rows(spark):
    values = [(None, None), ("a", None), ("a", nan), ("b", 1.0)]
    df = spark.createDataFrame(values, "`k.1` string, v double")
    assert rows.drop_empty_rows(df).count() == 3
    assert rows.drop_incomplete_rows(rows.nans_to_nulls(df)).count() == 1
    assert rows.drop_null_keys(df, ["k.1"]).count() == 3
    assert_rows_equal(rows.dedupe_rows(df), [(None, None), ("a", None), ("b", 1.0)])


def test_repair_removes_invalid_bytes_but_not_mojibake(spark):
    # The corrupt text is synthetic test data.
    corrupt_rows = [(b"\xff a\xef\xbf\xbd b\xc2\xa0",), ("Ã©".encode(),), (b" \xfe",)]
    df = spark.createDataFrame(corrupt_rows, "t binary").selectExpr(
        "string(t) AS t", "1 AS n"
    )
    assert to_tuples(rows.trim_text(rows.repair_text(df))) == [
        ("a b", 1),
        ("Ã©", 1),
        (None, 1),
    ]


def test_audit_includes_sources_with_all_rows_dropped(spark):
    input_df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], ["file"])
    counts_df = rows.audit_row_counts(
        input_df, input_df.filter("file = 'a'").distinct(), "file"
    )
    assert_rows_equal(counts_df, [("a", 2, 1, 1), ("b", 1, 0, 1), (None, 1, 0, 1)])


def test_foreign_key_lookup_uses_last_id_for_duplicate_names(spark):
    parties_df = spark.createDataFrame([(1, "P"), (2, "P"), (3, None)], ["id", "name"])
    people_df = spark.createDataFrame([("P",), ("p",), (None,)], ["party"])
    result_df = joins.lookup_foreign_key(
        people_df, "party", parties_df, "name", "party_id"
    )
    assert_rows_equal(result_df, [("P", 2), ("p", None), (None, None)])


def test_later_alias_entries_and_overrides_take_precedence(spark):
    entries = [
        {"libelle": "Ed Roy", "prenom": "Éd", "nom": "Roy"},
        {"libelle": "Éd Roy", "prenom": "Éd", "nom": "Roy"},
        {"libelle": "Cap", "prenom": "Su"},
    ]
    overrides = [
        {"variante": "ED ROY", "cible": "ÉD ROY"},
        {"variante": "CAP", "cible": "NOWHERE"},
        {"variante": "E. ROY", "cible": "ED ROY"},
    ]
    aliases_df = aliases.alias_table(
        create_seed_table(spark, entries, SCHEMAS["candidate_entries"]),
        create_seed_table(spark, overrides, SCHEMAS["alias_overrides"]),
    )
    expected = {
        "ed roy": 2,
        "ed_roy": 1,
        "éd roy": 2,
        "e. roy": 1,
        "cap": None,
        "éd-roy": None,
        None: None,
    }
    labels_df = spark.createDataFrame(list(zip(expected)), ["label"])
    assert_rows_equal(
        aliases.resolve_aliases(labels_df, "label", aliases_df), expected.items()
    )


def test_seed_table_rejects_unknown_fields(spark):
    with pytest.raises(ValueError, match="label"):
        create_seed_table(spark, [{"label": "Cap"}], SCHEMAS["candidate_entries"])


def test_conform_to_schema_applies_database_style_coercion(spark):
    df = spark.createDataFrame(
        [("230.0", 2.7, 5, "x"), (None, nan, None, "y")], list("abcd")
    )
    conformed_df = constraints.conform_to_schema(df, "c double, a int, b int, e string")
    assert to_tuples(conformed_df) == [(5.0, 230, 3, None), (None,) * 4]
    with pytest.raises(PySparkException, match="d is not int"):
        constraints.conform_to_schema(df, "d int").collect()
    assert to_tuples(constraints.conform_to_schema(df, "d int", strict=False)) == [
        (None,),
        (None,),
    ]
