"""Line rules of the text readers, including dirty lines."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from flowrank.sources import labels, links, numbers, scores
from tests.conftest import line_table

INT_LINES = ["7", " 7", "+7", "007", "-0", "\t12 ", "", "   ", "1.5", "1e3", "0x1F", "12,5",
             "4 2", "n/a", "NaN", "٤٢", "１２", "9223372036854775807",
             "9223372036854775808", "-9223372036854775808", "99999999999999999999999", "--1"]


def test_integer_lines(spark):
    lines = line_table(spark, {"f.txt": INT_LINES})
    got = {r["line_no"]: r["value"] for r in numbers.integer_values(lines).collect()}
    expected = {1: 7, 2: 7, 3: 7, 4: 7, 5: 0, 6: 12, 18: 9223372036854775807,
                20: -9223372036854775808}
    assert got == expected
    rejected = numbers.invalid_integer_lines(lines).collect()
    assert len(rejected) + len(got) == len(INT_LINES)
    assert {r["line"] for r in rejected} >= {"", "   ", "1.5", "4 2", "9223372036854775808"}


def test_decimal_lines(spark):
    lines = line_table(spark, {"f.txt": ["12.5", "+7", "1e3", "3000000000", "-3.25", "NaN",
                                         "0x1F", "12,5", " ", "٤", "1e400", "7.0 "]})
    got = sorted(r["value"] for r in numbers.decimal_values(lines).collect())
    assert got == sorted([12.5, 7.0, 1000.0, 3e9, -3.25, 7.0])


_INT = re.compile(r"[ \t]*[+-]?[0-9]+[ \t]*")


def _python_rule(text: str):
    if not _INT.fullmatch(text):
        return None
    value = int(text.strip(" \t"))
    return value if -2**63 <= value < 2**63 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(
    st.from_regex(r"[ \t]{0,2}[+-]?[0-9]{1,21}[ \t]{0,2}", fullmatch=True),
    st.text(alphabet=" \t+-0123456789.eE,x٣", max_size=8)), min_size=1, max_size=20))
def test_integer_rule_matches_python(spark, texts):
    lines = line_table(spark, {"f.txt": texts})
    got = {r["line_no"]: r["value"] for r in numbers.with_integer_value(lines).collect()}
    assert got == {i + 1: _python_rule(t) for i, t in enumerate(texts)}


def test_link_lines(spark):
    lines = line_table(spark, {
        "links/part-000-0.txt": ["1 2 3 3", "2  1\t4 ", "", "   ", "5", "6 12a 1", "#REDIRECT 3",
                                 "7 -", "8 1e5", "9 None", "10 99999999999999999999"],
        "links/part-000-1.txt": ["1 1 4"],
    })
    edges = sorted((r["src"], r["dst"]) for r in links.read_edges(lines).collect())
    assert edges == [(1, 1), (1, 2), (1, 3), (1, 3), (1, 4), (2, 1), (2, 4)]
    bad = {r["line"] for r in links.invalid_link_lines(lines).collect()}
    assert bad == {"6 12a 1", "#REDIRECT 3", "7 -", "8 1e5", "9 None", "10 99999999999999999999"}


def test_label_lines(spark):
    lines = line_table(spark, {"labels/part-000-00.txt": [
        "10 Zeta page", "10 alpha", "11", "12 ", "13  doubled  inner ", "Talk:Foo 14", "#x",
        "", "  ", "15 École", "15 Ecole", "16\tTab"]})
    nodes = {r["id"]: r["label"] for r in labels.read_nodes(lines).collect()}
    assert nodes == {10: "Zeta page", 11: None, 12: "", 13: " doubled  inner ",
                     15: "Ecole"}
    bad = {r["line"] for r in labels.invalid_label_lines(lines).collect()}
    assert bad == {"Talk:Foo 14", "#x", "", "  ", "16\tTab"}


def test_score_lines(spark):
    lines = line_table(spark, {"vectors/start-000-00.txt": [
        "1 0.000015", "2\t1.5E-5", "3 1.5e-05 ", "4 0", "5 -2", "6 nan", "7 inf", "8 0,5", "9 x",
        "10", "11 2", "11 3", "1e2 1"]})
    vec = {r["id"]: r["score"] for r in scores.read_vector(lines).collect()}
    assert vec == {1: 1.5e-5, 2: 1.5e-5, 3: 1.5e-5, 4: 0.0, 5: -2.0, 11: 3.0}
    bad = {r["line"] for r in scores.invalid_score_lines(lines).collect()}
    assert bad == {"6 nan", "7 inf", "8 0,5", "9 x", "10", "1e2 1"}
