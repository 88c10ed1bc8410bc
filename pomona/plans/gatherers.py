"""Who the gatherers are and what they are good at.

* :func:`fruit_performance`: weight per picking day against the usual for the fruit.
* :func:`identities`: one person for every spelling of a name in raw deliveries.
* :func:`similar_names`: persons whose names differ by one or two letters.
* :func:`longest_streaks`: each gatherer's longest run of picking days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.functions.names import UNICODE_SPACES, composed, trimmed
from pomona.sources.folders import stored
from pomona.sources.tables import load_harvest, read_table


def fruit_performance(harvest: DataFrame) -> DataFrame:
    """How much of a fruit each gatherer picks a day, compared with everyone's average.

    Columns: ``gatherer, fruit, picking_days, weight_per_day,
    usual_weight_per_day, performance``. A performance above 1 is better than
    usual; it is NULL where the usual weight is not above zero. Rows with a
    NULL in any column do not count.
    """
    picked = (
        harvest.dropna(subset=["gatherer", "date", "fruit", "amount"])
        .groupBy("gatherer", "fruit", "date")
        .agg(F.sum("amount").alias("weight"))
        .groupBy("gatherer", "fruit")
        .agg(F.count(F.lit(1)).alias("picking_days"), F.sum("weight").alias("weight"))
    )
    # Totals per fruit are joined back, because a window would sort all gatherers of a common fruit in one task.
    usual = picked.groupBy("fruit").agg(
        (F.sum("weight").cast("double") / F.sum("picking_days")).alias("usual_weight_per_day")
    )
    per_day = F.col("weight").cast("double") / F.col("picking_days")
    return picked.join(usual, "fruit").select(
        "gatherer",
        "fruit",
        "picking_days",
        per_day.alias("weight_per_day"),
        "usual_weight_per_day",
        F.when(F.col("usual_weight_per_day") > 0, per_day / F.col("usual_weight_per_day")).alias("performance"),
    )


def person_key(name: str | Column) -> Column:
    """The name in one form: composed, unquoted, first name first, single spaces, lower case."""
    plain = F.replace(composed(name), F.lit('"'), F.lit(""))
    parts = F.split(plain, ",")
    plain = F.when(F.size(parts) == 2, F.concat_ws(" ", parts[1], parts[0])).otherwise(plain)
    return F.lower(F.regexp_replace(trimmed(plain), f"[{UNICODE_SPACES}]+", " "))


def identities(harvest: DataFrame) -> DataFrame:
    """``(gatherer, person, records)``: each stored spelling, the person's commonest spelling, and its rows.

    Of equally common spellings the first in code-point order names the
    person. Rows are counted per spelling first, so names are compared once
    each. NULL names are left out.
    """
    spellings = harvest.where("gatherer IS NOT NULL").groupBy("gatherer").agg(F.count(F.lit(1)).alias("records"))
    commonest = Window.partitionBy("person_key").orderBy(F.desc("records"), "gatherer")
    return spellings.withColumn("person_key", person_key("gatherer")).select(
        "gatherer", F.first("gatherer").over(commonest).alias("person"), "records"
    )


def _shortened(name: Column) -> Column:
    """All texts that leave out one character of ``name``."""
    without = lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    return F.when(F.length(name) > 0, F.transform(F.sequence(F.lit(1), F.length(name)), without)).otherwise(F.array().cast("array<string>"))


def similar_names(harvest: DataFrame) -> DataFrame:
    """Pairs of persons whose names are one or two changes apart, to check for misspellings.

    Columns: ``gatherer, likely_gatherer, distance, records, likely_records``.
    A change inserts, deletes or replaces one character of the name in the
    form that :func:`person_key` gives. The likely name has more records, or
    comes first in code-point order.

    Names that close become equal once up to two characters of each are left
    out. So every name is listed under all its shortened forms, and only names
    that meet under one are compared.
    """
    persons = identities(harvest).groupBy("person").agg(F.sum("records").alias("records"))
    persons = stored(persons.withColumn("name", person_key("person")), "persons")
    once = _shortened(F.col("name"))
    forms = F.concat(F.array("name"), once, F.flatten(F.transform(once, _shortened)))
    # Few files hold all persons, but their forms are work for every task.
    persons = persons.repartition(persons.sparkSession.sparkContext.defaultParallelism)
    listed = persons.select(F.struct("person", "records", "name").alias("one"), F.explode(F.array_distinct(F.transform(forms, lambda f: F.xxhash64(f)))).alias("form"))
    # Spark takes the list for as small as the persons it is made from, and would broadcast it.
    met = listed.join(listed.withColumnRenamed("one", "other").hint("merge"), "form").where("one.name < other.name").select("one", "other").distinct()
    pairs = met.withColumn("distance", F.levenshtein("one.name", "other.name", 2)).where("distance > 0")
    likely = (F.col("one.records") > F.col("other.records")) | ((F.col("one.records") == F.col("other.records")) & (F.col("one.person") < F.col("other.person")))
    less, more = (F.when(likely, F.col(a)).otherwise(F.col(b)) for a, b in (("other", "one"), ("one", "other")))
    return pairs.select(
        less["person"].alias("gatherer"), more["person"].alias("likely_gatherer"), "distance", less["records"].alias("records"), more["records"].alias("likely_records")
    )


def longest_streaks(harvest: DataFrame) -> DataFrame:
    """``(gatherer, first_day, last_day, days)`` of each gatherer's longest run of successive picking days.

    Of equally long runs the earliest counts. Rows without gatherer or date do not.
    """
    days = harvest.select("gatherer", F.to_date("date").alias("day")).dropna().distinct()
    # A gatherer's days are as many as the calendar has, however many rows they have. In a run, day less number stays the same.
    number = F.row_number().over(Window.partitionBy("gatherer").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", number)).groupBy("gatherer", "run").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"))
    longest = F.max_by(F.struct("first_day", "last_day", "days"), F.struct("days", -F.unix_date("first_day")))
    return runs.groupBy("gatherer").agg(longest.alias("longest")).select("gatherer", "longest.*")


def gatherer_fruit_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Performance per gatherer and fruit over the ``harvest`` table."""
    return fruit_performance(load_harvest(spark, tables_dir))


def gatherer_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name spellings of the raw ``harvest_text`` table."""
    return identities(read_table(spark, tables_dir, "harvest_text"))


def misspelt_gatherers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar names in the raw ``harvest_text`` table."""
    return similar_names(read_table(spark, tables_dir, "harvest_text"))


def picking_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest streaks in the ``harvest`` table."""
    return longest_streaks(load_harvest(spark, tables_dir))


# DuckDB SQL stating what each query returns, over views named ``harvest`` and ``harvest_text``.
# For similar names there is none: its distance counts bytes.

GATHERER_FRUIT_PERFORMANCE_SQL = """
WITH g AS (SELECT gatherer, fruit, count(DISTINCT date) AS picking_days, sum(CAST(amount AS DECIMAL(18,6))) AS weight
           FROM harvest WHERE gatherer IS NOT NULL AND date IS NOT NULL AND fruit IS NOT NULL AND amount IS NOT NULL
           GROUP BY gatherer, fruit),
f AS (SELECT fruit, CAST(sum(weight) AS DOUBLE) / sum(picking_days) AS usual FROM g GROUP BY fruit)
SELECT gatherer, fruit, picking_days, CAST(weight AS DOUBLE) / picking_days AS weight_per_day, usual AS usual_weight_per_day,
       CASE WHEN usual > 0 THEN CAST(weight AS DOUBLE) / picking_days / usual END AS performance
FROM g JOIN f USING (fruit)
"""

_SPACE_SQL = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

GATHERER_IDENTITIES_SQL = rf"""
WITH s AS (SELECT gatherer, count(*) AS records, replace(nfc_normalize(gatherer), '"', '') AS plain
           FROM harvest_text WHERE gatherer IS NOT NULL GROUP BY gatherer),
k AS (SELECT gatherer, records, lower(trim(regexp_replace(
          regexp_replace(plain, '^([^,]*),([^,]*)$', '\2 \1', 's'), '{_SPACE_SQL}', ' ', 'g'))) AS key FROM s)
SELECT gatherer, first_value(gatherer) OVER (PARTITION BY key ORDER BY records DESC, gatherer) AS person, records FROM k
"""

PICKING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT gatherer, date FROM harvest WHERE gatherer IS NOT NULL AND date IS NOT NULL),
n AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY gatherer ORDER BY date) AS INTEGER) AS run FROM d),
r AS (SELECT gatherer, min(date) AS first_day, max(date) AS last_day, count(*) AS days FROM n GROUP BY gatherer, run)
SELECT gatherer, first_day, last_day, days FROM r
QUALIFY row_number() OVER (PARTITION BY gatherer ORDER BY days DESC, first_day) = 1
"""
