"""Arrivals cleaning, model and reports against their reference SQL."""

from __future__ import annotations

import os

import pytest

from martkit.plans import arrivals, reference_sql

ORACLE_QUERIES = [
    "clean_arrivals",
    "arrival_date_parts",
    "clean_airports",
    "clean_airport_codes",
    "clean_countries",
    "clean_visa_types",
    "clean_entry_modes",
    "clean_cities",
    "clean_states",
    "clean_airlines",
    "state_demographics",
    "clean_demographics",
    "fact_arrivals",
    "arrival_orphan_keys",
    "decode_arrival_codes",
    "arrivals_without_departure",
    "popular_entry_modes",
    "popular_visa_types",
    "top_airline_per_country",
    "arrivals_by_port_month",
    "overstays_by_country",
]


def test_missing_source_raises(spark, data_root):
    sources = arrivals.load_inputs(spark, os.path.join(data_root, "sf0.001"))
    del sources["airlines"]
    with pytest.raises(ValueError):
        arrivals.build_dimensions(sources)
