"""Column functions for export text, against Python's own string semantics."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statefold.functions import text as T

WS = T.WHITESPACE


def one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whitespace_set_is_pythons():
    python_ws = {chr(i) for i in range(0x110000) if chr(i).isspace()}
    assert set(WS) == python_ws
    assert "​" not in WS


text_samples = st.text(alphabet=st.sampled_from(list(WS) + list(string.ascii_letters) + list("'-.3 éßİǅ​")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(text_samples, min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    assert one(spark, T.strip_whitespace, values) == [v.strip() for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abcXYZ'-. 3é")), max_size=12), min_size=1, max_size=20))
def test_title_case_matches_python_on_latin_text(spark, values):
    assert one(spark, T.title_case, values) == [v.title() for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.from_regex(r"[+-]?[0-9a-z]{0,7}", fullmatch=True), min_size=1, max_size=20))
def test_zero_pad_matches_zfill(spark, values):
    assert one(spark, T.zero_pad, values) == [v.zfill(5) for v in values]


def test_scalar_cases(spark):
    assert one(spark, T.title_case, ["miami-DADE", "3rd ward", "doña ANA", "o'brien"]) == [
        "Miami-Dade", "3Rd Ward", "Doña Ana", "O'Brien"]
    assert one(spark, T.zero_pad, ["1001", "123456", "-12", ""]) == ["01001", "123456", "-0012", "00000"]
    assert one(spark, T.state_key, ["12.7", "-3.9", "1e3", "1,000", "1d", None, " 12 ", "inf", "NaN", "-1"]) == [
        12, -3, 1000, -1, -1, -1, 12, -1, -1, -1]
    assert one(spark, T.strip_tags, ["<p>a</p><p>b</p>", "x <b", "&amp;", "<a\nb>c"]) == ["ab", "x <b", "&amp;", "c"]
    assert one(spark, T.clean_text, ["nan", "finance", None, "N/A", " <b>nan</b> ", "Sam <sam@example.org>"]) == [
        "", "finance", "", "", "", "Sam"]
    assert one(spark, T.clean_amount, ["$5,000", "<i>2500.5</i>", " 3e5 ", "Varies", "inf", "1e999", None]) == [
        0.0, 2500.5, 300000.0, 0.0, 0.0, 0.0, 0.0]
    assert one(spark, T.strip_whitespace, ["\t a \n", "\xa0b\xa0", "​c​"]) == ["a", "b", "​c​"]


def test_missing_tokens_are_exact(spark):
    values = ["NA", "na", " NA", "None", "", None, "null", "Null"]
    assert one(spark, T.is_missing, values) == [True, False, False, True, True, True, True, False]
