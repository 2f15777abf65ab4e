"""Edge-case tests for column expressions. All malformed inputs are synthetic."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from arealens.functions import distributions, labels, numeric, parsing
from tests import brute_force
from tests.comparing import values
from tests.odd_rows import DIRTY_NUMBERS, INF, NAN

SHARES = {"White": "a", "Black": "b", "Hispanic": "c"}


def test_to_number_accepts_only_finite_ascii_decimals(frame):
    numbers = values(frame(x=DIRTY_NUMBERS), parsing.to_number("x"))
    assert numbers[:6] == [1.5, 3, 0.25, 7, 1200, -4]
    assert set(numbers[6:]) == {None}


def test_to_time_parses_valid_dates_as_naive_timestamps(frame):
    valid = {
        " 6/3/2024 ": datetime(2024, 6, 3),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2023-02-29",
        "2024-6-30",
        "2024",
        "0000-01-01",
        "2024-06-30 24:00:00",
        "now",
        None,
    ]
    timestamps = values(frame(x=[*valid, *invalid]), parsing.to_time("x"))
    assert timestamps == [*valid.values()] + [None] * len(invalid)


def test_to_time_accepts_custom_formats(frame):
    timestamps = values(
        frame(x=["30.06.2024", "soon"]), parsing.to_time("x", ["dd.MM.yyyy"])
    )
    assert timestamps == [datetime(2024, 6, 30), None]


def test_categories_match_exactly(frame):
    df = frame(x=["High", "Low", "low", " Low", None])
    levels = ["Low", "Medium", "High"]
    assert values(df, parsing.ordered_category("x", levels)) == [
        "High",
        "Low",
        None,
        None,
        None,
    ]
    assert values(df, parsing.category_order("x", levels)) == [3, 1, None, None, None]


def test_normalize_code(frame):
    df = frame(
        x=[
            "85001.0",
            "ZCTA5 85001",
            "85001-1234",
            "850011234",
            " 2134 ",
            "2134.0",
            "",
            None,
        ]
    )
    assert values(df, parsing.normalize_code("x")) == ["85001"] * 4 + [None] * 4
    padded = values(df, parsing.normalize_code("x", pad=True))
    assert padded == ["85001"] * 4 + ["02134"] + [None] * 3
    assert values(frame(x=[2134]), parsing.normalize_code("x", pad=True)) == ["02134"]


def test_majority_and_plurality_labels(frame):
    df = frame(a=[50, NAN, None, INF], b=[50, 20, None, 51], c=[0, 30, None, 60])
    assert values(df, labels.majority_label(SHARES)) == ["Diverse"] * 3 + [
        "Majority Black"
    ]
    plurality_labels = values(df, labels.plurality_label(SHARES, prefix=""))
    assert plurality_labels == ["White", "Hispanic", None, "Hispanic"]


def test_significance_stars(frame):
    stars = values(
        frame(p=[0.0009, 0.001, 0.049, 0.05, None]), labels.significance_stars("p")
    )
    assert stars == ["***", "**", "*", "ns", "ns"]


def test_label_at_index_returns_null_for_null_index(frame):
    df = frame(place=[2, None]).repartition(1)
    assert values(df, labels.label_at_index("place", ["it's", "a\\b"])) == [
        "a\\b",
        None,
    ]


def test_slugify_and_format_percent(frame):
    df = frame(name=[" Los Peñarvos, QV-ZL ", None], share=[12.34, NAN])
    assert values(df, labels.slugify("name")) == ["los_peñarvos_qv_zl", None]
    assert values(df, labels.format_percent("share")) == ["12.3%", None]


def test_sum_shares(frame):
    df = frame(a=[10.0, 10.0, 10.0], b=[2.5, None, INF])
    assert values(df, numeric.sum_shares(["a", "b"])) == [12.5, None, None]
    assert values(df, numeric.sum_shares(["a", "b"], null_as_zero=True)) == [
        12.5,
        10,
        10,
    ]


def test_round_half_even(frame):
    rounded = values(frame(x=[1.015, 0.125, 0.375]), numeric.round_half_even("x", 2))
    assert rounded == [1.01, 0.12, 0.38]


def test_f_upper_tail_matches_reference_series(frame):
    cases = [
        (f, d1, d2)
        for f in (0, 1e-9, 0.7, 3.0, 60)
        for d1 in (1, 4)
        for d2 in (1, 6.5, 80_000)
    ]
    df = frame(**dict(zip(["f", "d1", "d2"], zip(*cases))))
    expected = [brute_force.f_tail(*case) for case in cases]
    assert values(df, distributions.f_upper_tail("f", "d1", "d2")) == pytest.approx(
        expected, rel=1e-8
    )


def test_t_distribution_converges_to_normal(frame):
    df = frame(t=[-2.5] * 3, dof=[10**8, 10**12, 0])
    normal_p = math.erfc(2.5 / math.sqrt(2))
    p_values = values(df, distributions.t_two_sided_p_value("t", "dof"))
    assert p_values == pytest.approx([normal_p, normal_p, None])
    assert values(df, distributions.normal_two_sided_p_value("t")) == pytest.approx(
        [normal_p] * 3
    )


def test_t_critical_values(frame):
    undefined, *critical = values(
        frame(dof=[0, 1, 2, 10, 10**12]), distributions.t_critical("dof")
    )
    expected = [12.7062047362, 4.30265272975, 2.22813885199, 1.95996398454]
    assert critical == pytest.approx(expected, rel=1e-10)
    assert undefined is None


def test_normal_quantiles_are_precise_in_both_tails(frame):
    probabilities = [1e-30, 1e-12, 1e-5, 0.01, 0.07, 0.08, 0.3, 0.5]
    df = frame(p=probabilities)
    expected = [brute_force.NORMAL.inv_cdf(p) for p in probabilities]
    lower = values(df, distributions.normal_quantile("p", "1 - p"))
    assert lower == pytest.approx(expected, rel=1e-14)
    assert values(df, -distributions.normal_quantile("1 - p", "p")) == lower
