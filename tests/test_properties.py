"""Property-based tests for the text expressions. Each example is a batch, for speed."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import charsets, delimited
from tallyhouse.functions.text import null_if_missing, repair, trim_space
from tests import plain_files as plain
from tests.comparing import to_tuples

batch_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)

EDGE_CASE_CHARS = st.sampled_from('",;\r\n \\NA\xa0\N{REPLACEMENT CHARACTER}')
EDGE_CASE_TEXT = st.text(EDGE_CASE_CHARS | st.characters(codec="utf-8"))
BYTE_ORDER_MARKS = st.sampled_from([b"", b"\xef\xbb\xbf", b"\xff\xfe", b"\xfe\xff"])
EDGE_CASE_BYTES = st.sampled_from(b"\x00a\x80\x81\xa0\xc3\xd8\xdc\xe2\xed\xf0")
ANY_BYTES = st.lists(EDGE_CASE_BYTES | st.integers(0, 255)).map(bytes)


def batches(strategy):
    return st.lists(strategy, min_size=25, max_size=25)


def evaluate_expression(spark, values, data_type, transform):
    df = spark.createDataFrame(list(zip(values)), f"value {data_type}")
    return [result for (result,) in to_tuples(df.select(transform(F.col("value"))))]


@batch_settings
@given(batches(st.builds(bytes.__add__, BYTE_ORDER_MARKS, ANY_BYTES)))
def test_decoding_arbitrary_bytes_matches_python(spark, payloads):
    def decode(data):
        return repair(charsets.decode(data, charsets.infer_encoding(data, F.lit(None))))

    decoded = evaluate_expression(spark, payloads, "binary", decode)
    assert decoded == [
        plain.decode(data)[1].replace("\N{REPLACEMENT CHARACTER}", "")
        for data in payloads
    ]


@batch_settings
@given(batches(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4)))
def test_csv_records_round_trip(spark, records):
    def round_trip(values):
        comma = F.lit(",")
        return delimited.split_fields(
            delimited.first_record(delimited.join_fields(values), comma), comma
        )

    assert evaluate_expression(spark, records, "array<string>", round_trip) == records


@batch_settings
@given(batches(EDGE_CASE_TEXT))
def test_cleaning_is_idempotent(spark, texts):
    def clean(text):
        return null_if_missing(trim_space(repair(text)))

    assert evaluate_expression(
        spark, texts, "string", lambda col: clean(clean(col))
    ) == list(map(plain.clean_value, texts))
