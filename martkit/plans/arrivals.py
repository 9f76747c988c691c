"""Border arrivals: cleaning the admission records and code lists, the arrivals star, its
validation and the reports over it.

Raw admission records hold every code as a double and dates as day counts from
1960-01-01. Cleaning truncates the codes to integers, turns day counts into dates and
renames the columns in one ``select``. The code lists, airports, airlines and city
demographics are small reference tables of fixed size; the fact is built with semi joins
against them, which Spark broadcasts by its size check.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions.text import region_substring, rounded_ratio
from martkit.functions.time import day_offset_to_date, split_date_parts
from martkit.operators.relational import orphan_keys_by_relationship, semi_join_chain
from martkit.sources.files import read_table

# The five race groups of the demographics file, as spelled in the file, with the column
# name each becomes after pivoting.
RACE_COLUMNS = {
    "American Indian and Alaska Native": "american_indian_and_alaska_native",
    "Asian": "asian",
    "Black or African-American": "black_or_african_american",
    "Hispanic or Latino": "hispanic_or_latino",
    "White": "white",
}

# Airport types that are ports of entry for the model.
PORT_AIRPORT_TYPES = ["large_airport", "medium_airport", "small_airport"]

CLEAN_ARRIVAL_TYPES = [
    ("cic_id", "int"),
    ("year", "int"),
    ("month", "int"),
    ("cit_country_code", "int"),
    ("orig_country_code", "int"),
    ("port_code", "string"),
    ("arrival_date", "date"),
    ("mode_code", "int"),
    ("state_code", "string"),
    ("departure_date", "date"),
    ("age", "int"),
    ("visa_code", "int"),
    ("counter", "int"),
    ("visa_post", "string"),
    ("matflag", "string"),
    ("birth_year", "int"),
    ("dtaddto", "string"),
    ("gender", "string"),
    ("airline", "string"),
    ("admnum", "double"),
    ("fltno", "string"),
    ("visa_type", "string"),
]
DATE_PART_TYPES = [("arrival_year", "string"), ("arrival_month", "string"), ("arrival_day", "string")]
FACT_TYPES = CLEAN_ARRIVAL_TYPES + DATE_PART_TYPES
FACT_DDL = ", ".join(f"{n} {t}" for n, t in FACT_TYPES)
PARTITION_COLUMNS = ["arrival_year", "arrival_month", "arrival_day"]

SOURCE_TABLES = ["border_arrivals", "arrival_codes", "city_demographics", "airports", "airlines"]


# ---------------------------------------------------------------------------------------
# Cleaning


def build_clean_arrivals(raw: DataFrame) -> DataFrame:
    """Typed, renamed arrival records: 22 columns, one row per input row."""
    def code(c: str):
        return F.col(c).try_cast("int")

    return raw.select(
        code("cicid").alias("cic_id"),
        code("i94yr").alias("year"),
        code("i94mon").alias("month"),
        code("i94cit").alias("cit_country_code"),
        code("i94res").alias("orig_country_code"),
        F.col("i94port").alias("port_code"),
        day_offset_to_date("arrdate").alias("arrival_date"),
        code("i94mode").alias("mode_code"),
        F.col("i94addr").alias("state_code"),
        day_offset_to_date("depdate").alias("departure_date"),
        code("i94bir").alias("age"),
        code("i94visa").alias("visa_code"),
        code("count").alias("counter"),
        F.col("visapost").alias("visa_post"),
        "matflag",
        code("biryear").alias("birth_year"),
        "dtaddto",
        "gender",
        "airline",
        F.col("admnum").cast("double").alias("admnum"),
        "fltno",
        F.col("visatype").alias("visa_type"),
    )


def build_arrival_date_parts(clean: DataFrame) -> DataFrame:
    """Add text ``arrival_year``, ``arrival_month`` and ``arrival_day`` of the arrival date."""
    parts = split_date_parts("arrival_date")
    return clean.withColumns(
        {"arrival_year": parts["year"], "arrival_month": parts["month"], "arrival_day": parts["day"]}
    )


def code_list(codes: DataFrame, list_name: str) -> DataFrame:
    return codes.where(F.col("list_name") == F.lit(list_name))


def build_clean_airport_codes(codes: DataFrame) -> DataFrame:
    return code_list(codes, "port").select(F.col("code").alias("airport_code"), F.col("label").alias("airport_name"))


def build_clean_countries(codes: DataFrame) -> DataFrame:
    return code_list(codes, "country").select(
        F.col("code").try_cast("int").alias("country_code"), F.col("label").alias("country_name")
    )


def build_clean_visa_types(codes: DataFrame) -> DataFrame:
    return code_list(codes, "visa").select(
        F.col("code").try_cast("int").alias("visa_code"), F.col("label").alias("visa_type")
    )


def build_clean_entry_modes(codes: DataFrame) -> DataFrame:
    return code_list(codes, "mode").select(
        F.col("code").try_cast("int").alias("mode_code"), F.col("label").alias("mode_name")
    )


def build_clean_cities(codes: DataFrame) -> DataFrame:
    """The 'city' list; despite its name it holds state codes and names."""
    return code_list(codes, "city").select(F.col("code").alias("city_code"), F.col("label").alias("city_name"))


def build_clean_states(codes: DataFrame) -> DataFrame:
    return code_list(codes, "state").select(F.col("code").alias("state_code"), F.col("label").alias("state_name"))


def build_clean_airports(airports: DataFrame) -> DataFrame:
    """US large, medium and small airports, with the state of the region and a float
    elevation; ``local_code`` becomes ``port_code``."""
    kept = airports.where(
        (F.col("iso_country") == F.lit("US")) & F.col("type").isin(PORT_AIRPORT_TYPES)
    )
    return kept.select(
        "ident",
        "type",
        "name",
        F.col("elevation_ft").try_cast("float").alias("elevation_ft"),
        "continent",
        "iso_country",
        region_substring("iso_region").alias("iso_region"),
        "municipality",
        "gps_code",
        "iata_code",
        F.col("local_code").alias("port_code"),
        "coordinates",
    )


def build_clean_airlines(airlines: DataFrame) -> DataFrame:
    """Airlines with an IATA code and an id above 1 (-1 is unknown, 1 private)."""
    kept = airlines.where(F.col("iata").isNotNull() & (F.col("airline_id") > F.lit(1)))
    return kept.select(
        "airline_id", "name", "alias", F.col("iata").alias("airline"), "icao", "call_sign", "country", "active"
    )


CITY_ATTRIBUTES = [
    "city",
    "state",
    "median_age",
    "male_population",
    "female_population",
    "total_population",
    "number_of_veterans",
    "foreign_born",
    "average_household_size",
    "state_code",
]


def build_clean_demographics(demographics: DataFrame) -> DataFrame:
    """One row per distinct city attribute set with the five race counts pivoted into
    columns (summed, 0 where absent). The race values are listed, so the pivot needs no
    extra job to discover them and the schema is fixed."""
    counts = demographics.select(*CITY_ATTRIBUTES, "race", F.col("count").try_cast("bigint").alias("n"))
    pivoted = counts.groupBy(*CITY_ATTRIBUTES).pivot("race", list(RACE_COLUMNS)).agg(F.sum("n"))
    return pivoted.select(
        *CITY_ATTRIBUTES,
        *[F.coalesce(F.col(f"`{race}`"), F.lit(0)).cast("bigint").alias(name) for race, name in RACE_COLUMNS.items()],
    )


def build_state_demographics(clean_demographics: DataFrame) -> DataFrame:
    """Population totals per state and seven shares of the total, rounded half up."""
    def number(c: str):
        return F.col(c).try_cast("double")

    sums = clean_demographics.groupBy("state_code", "state").agg(
        F.sum(number("total_population")).alias("total_population"),
        F.sum(number("male_population")).alias("male_population"),
        F.sum(number("female_population")).alias("female_population"),
        *[F.sum(name).cast("bigint").alias(name) for name in RACE_COLUMNS.values()],
    )
    shares = ["male_population", "female_population", *RACE_COLUMNS.values()]
    return sums.select(
        "state_code",
        "state",
        "total_population",
        "male_population",
        "female_population",
        *RACE_COLUMNS.values(),
        *[rounded_ratio(c, "total_population").alias(f"{c}_ratio") for c in shares],
    )


# ---------------------------------------------------------------------------------------
# The model


def load_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}


def build_dimensions(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine cleaned dimensions of the arrivals star."""
    for name in SOURCE_TABLES:
        if name not in sources:
            raise ValueError(f"dataset {name!r} is missing")
    codes = sources["arrival_codes"]
    return {
        "airports": build_clean_airports(sources["airports"]),
        "airport_codes": build_clean_airport_codes(codes),
        "countries": build_clean_countries(codes),
        "visa_types": build_clean_visa_types(codes),
        "entry_modes": build_clean_entry_modes(codes),
        "cities": build_clean_cities(codes),
        "states": build_clean_states(codes),
        "airlines": build_clean_airlines(sources["airlines"]),
        "state_demographics": build_state_demographics(build_clean_demographics(sources["city_demographics"])),
    }


def fact_links(dims: Mapping[str, DataFrame]) -> list[tuple[str, DataFrame, str, str]]:
    """The seven fact relationships: (name, dimension, fact column, dimension column)."""
    return [
        ("demographics", dims["state_demographics"], "state_code", "state_code"),
        ("port", dims["airports"], "port_code", "port_code"),
        ("airline", dims["airlines"], "airline", "airline"),
        ("country", dims["countries"], "orig_country_code", "country_code"),
        ("visa", dims["visa_types"], "visa_code", "visa_code"),
        ("mode", dims["entry_modes"], "mode_code", "mode_code"),
        ("state", dims["states"], "state_code", "state_code"),
    ]


def build_fact_arrivals(clean: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Cleaned arrivals whose every foreign key has a dimension row (joined on the visa
    code, not the admission class), with text date parts for partitioning."""
    links = [(dim, fk, pk) for _, dim, fk, pk in fact_links(dims)]
    return build_arrival_date_parts(semi_join_chain(clean, links))


def build_arrival_orphan_keys(clean: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct foreign-key values of cleaned arrivals with no dimension row, per
    relationship; NULL counts as one value. The arrivals are scanned once."""
    return orphan_keys_by_relationship(clean, fact_links(dims))


def code_labels(codes: DataFrame) -> DataFrame:
    """One label per (list, code): the smallest label after trimming spaces."""
    return codes.groupBy("list_name", "code").agg(F.min(F.trim("label")).alias("label"))


def build_decode_arrival_codes(raw: DataFrame, codes: DataFrame, fallback_state: str = "99") -> DataFrame:
    """Replace arrival codes with labels; an unlisted or missing state takes the label of
    the fallback state code."""
    labels = code_labels(codes)

    def lookup(list_name: str, name: str) -> DataFrame:
        return labels.where(F.col("list_name") == F.lit(list_name)).select(
            F.col("code").alias(f"_{name}_code"), F.col("label").alias(name)
        )

    rows = raw.select(
        F.col("cicid").try_cast("int").alias("cic_id"),
        F.col("i94port").alias("_port"),
        F.col("i94res").try_cast("int").cast("string").alias("_country"),
        F.col("i94mode").try_cast("int").cast("string").alias("_mode"),
        F.col("i94visa").try_cast("int").cast("string").alias("_visa"),
        F.col("i94addr").alias("_state"),
    )
    for list_name, key, name in [
        ("port", "_port", "port_name"),
        ("country", "_country", "country_name"),
        ("mode", "_mode", "mode_name"),
        ("visa", "_visa", "visa_name"),
        ("state", "_state", "state_name"),
    ]:
        table = lookup(list_name, name)
        rows = rows.join(table, rows[key] == table[f"_{name}_code"], "left").drop(f"_{name}_code")
    # The fallback label is a scalar subquery: at most one row per (list, code), evaluated
    # inside the plan rather than fetched to the driver while the plan is built.
    fallback = (
        labels.where((F.col("list_name") == F.lit("state")) & (F.col("code") == F.lit(fallback_state)))
        .select("label")
        .scalar()
    )
    return rows.select(
        "cic_id",
        "port_name",
        "country_name",
        "mode_name",
        "visa_name",
        F.coalesce(F.col("state_name"), fallback).alias("state_name"),
    )


# ---------------------------------------------------------------------------------------
# Reports over the fact


def build_arrivals_without_departure(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_if(F.col("departure_date").isNull()).alias("without_departure"),
    )


def _ranked_by_label(fact: DataFrame, fk: str, labels: DataFrame, pk: str, name: str) -> DataFrame:
    per_code = fact.groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    joined = per_code.join(labels, per_code[fk] == labels[pk])
    return (
        joined.groupBy(name)
        .agg(F.sum("n").cast("bigint").alias("arrivals"))
        .orderBy(F.desc("arrivals"), F.asc(name))
    )


def build_popular_entry_modes(fact: DataFrame, modes: DataFrame) -> DataFrame:
    """Entry modes ranked by arrivals (counts are taken per code before the label join)."""
    return _ranked_by_label(fact, "mode_code", modes, "mode_code", "mode_name")


def build_popular_visa_types(fact: DataFrame, visas: DataFrame) -> DataFrame:
    """Visa categories ranked by arrivals, joined on the visa code."""
    return _ranked_by_label(fact, "visa_code", visas, "visa_code", "visa_type")


def build_top_airline_per_country(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """For each country of origin, the airline(s) with the most arrivals (ties kept)."""
    per_pair = fact.groupBy("orig_country_code", "airline").agg(F.count(F.lit(1)).alias("n"))
    named = per_pair.join(countries, per_pair["orig_country_code"] == countries["country_code"])
    counts = named.groupBy("country_name", "airline").agg(F.sum("n").cast("bigint").alias("arrivals"))
    # The counts hold at most one row per (country, airline), so a window per country is
    # bounded by the number of airlines, however skewed the arrivals are.
    by_country = Window.partitionBy("country_name").orderBy(F.desc("arrivals"))
    return counts.withColumn("_rank", F.rank().over(by_country)).where(F.col("_rank") == 1).select(
        "country_name", "airline", "arrivals"
    )


# ---------------------------------------------------------------------------------------
# Entry points over a data folder


def _src(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_arrivals(_src(spark, data_dir, "border_arrivals"))


def arrival_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = build_arrival_date_parts(clean_arrivals(spark, data_dir))
    return parts.select("cic_id", "arrival_date", "arrival_year", "arrival_month", "arrival_day")


def clean_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_airports(_src(spark, data_dir, "airports"))


def clean_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_airport_codes(_src(spark, data_dir, "arrival_codes"))


def clean_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_countries(_src(spark, data_dir, "arrival_codes"))


def clean_visa_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_visa_types(_src(spark, data_dir, "arrival_codes"))


def clean_entry_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_entry_modes(_src(spark, data_dir, "arrival_codes"))


def clean_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_cities(_src(spark, data_dir, "arrival_codes"))


def clean_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_states(_src(spark, data_dir, "arrival_codes"))


def clean_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_airlines(_src(spark, data_dir, "airlines"))


def state_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_state_demographics(build_clean_demographics(_src(spark, data_dir, "city_demographics")))


def _fact(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    sources = load_inputs(spark, data_dir)
    dims = build_dimensions(sources)
    # The fact only tests membership of a state code in the demographics, so the semi
    # join reads the codes instead of the pivoted and summed state table.
    keys = {**dims, "state_demographics": sources["city_demographics"].select("state_code")}
    return build_fact_arrivals(build_clean_arrivals(sources["border_arrivals"]), keys), dims


def fact_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fact(spark, data_dir)[0]


def arrival_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = load_inputs(spark, data_dir)
    return build_arrival_orphan_keys(build_clean_arrivals(sources["border_arrivals"]), build_dimensions(sources))


def decode_arrival_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_decode_arrival_codes(_src(spark, data_dir, "border_arrivals"), _src(spark, data_dir, "arrival_codes"))


def arrivals_without_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_arrivals_without_departure(fact_arrivals(spark, data_dir))


def popular_entry_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dims = _fact(spark, data_dir)
    return build_popular_entry_modes(fact, dims["entry_modes"])


def popular_visa_types(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dims = _fact(spark, data_dir)
    return build_popular_visa_types(fact, dims["visa_types"])


def top_airline_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dims = _fact(spark, data_dir)
    return build_top_airline_per_country(fact, dims["countries"])


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_demographics(_src(spark, data_dir, "city_demographics"))


# Visa categories of the admission records: code and the share column it feeds.
VISA_CATEGORIES = {1: "business", 2: "pleasure", 3: "student"}


def build_arrivals_by_port_month(fact: DataFrame) -> DataFrame:
    """Arrivals per port of entry and month of arrival, with the share of each visa
    category rounded half up to 2 places. One grouped pass with a conditional count per
    listed category."""
    month = F.make_date(F.year("arrival_date"), F.month("arrival_date"), F.lit(1))
    counts = fact.groupBy("port_code", month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        *[F.count_if(F.col("visa_code") == F.lit(code)).alias(name) for code, name in VISA_CATEGORIES.items()],
    )
    return counts.select(
        "port_code",
        "month_start",
        "arrivals",
        *[rounded_ratio(name, "arrivals").alias(f"{name}_share") for name in VISA_CATEGORIES.values()],
    )


def arrivals_by_port_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_arrivals_by_port_month(fact_arrivals(spark, data_dir))


def build_overstays_by_country(fact: DataFrame, codes: DataFrame, as_of: date = date(2026, 1, 1)) -> DataFrame:
    """Per country of origin, the arrivals who left after their admission ended or haven't left by ``as_of``.

    An admission ends on the date that ``dtaddto`` gives as month, day and year; with anything else in
    it, such as "D/S" (duration of status), the admission has no end and counts as an arrival only.
    """
    is_date = F.col("dtaddto").rlike("^[0-9]{8}") & (F.char_length("dtaddto") == 8)
    iso = F.concat_ws("-", F.substring("dtaddto", 5, 4), F.substring("dtaddto", 1, 2), F.substring("dtaddto", 3, 2))
    stays = fact.withColumn("admitted_to", F.when(is_date, iso.try_cast("date")))
    still_here = F.col("departure_date").isNull() & (F.col("admitted_to") < F.lit(as_of))
    counts = stays.groupBy("orig_country_code").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count("admitted_to").alias("limited_arrivals"),
        F.count_if(F.col("departure_date") > F.col("admitted_to")).alias("left_late"),
        F.count_if(still_here).alias("not_left"),
    )
    names = (
        codes.where("list_name = 'country'")
        .groupBy(F.col("code").try_cast("int").alias("orig_country_code"))
        .agg(F.min(F.trim("label")).alias("country_name"))
    )
    share = F.try_divide(F.col("left_late") + F.col("not_left"), F.col("limited_arrivals"))
    return counts.join(names, "orig_country_code", "left").select(
        "orig_country_code", "country_name", "arrivals", "limited_arrivals", "left_late", "not_left", share.alias("overstay_share")
    )


def overstays_by_country(spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)) -> DataFrame:
    return build_overstays_by_country(fact_arrivals(spark, data_dir), _src(spark, data_dir, "arrival_codes"), as_of)
