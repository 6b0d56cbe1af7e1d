"""One name for each event, despite spelling variants.

Two names are variants if one edit turns one into the other: a character added,
removed or replaced, or two neighbours swapped. Names aren't compared in pairs. Each
emits keys that only its variants have too:

* its text without one character, with that character's place: shared by names with
  another character there;
* its text without one character: the whole text of a name that lacks it;
* its text with two neighbours in alphabetical order, with their place: shared by
  names that have them the other way round.

Every name links to one other under its key, so the work grows with the names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekit.operators.components import components
from pacekit.operators.lookup import attach, stage


def comparable(name: Column) -> Column:
    """Lower case, single spaces, trimmed."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def _variant_links(forms: DataFrame) -> DataFrame:
    """Edges ``u``, ``v`` that connect every two of the distinct ``form`` values that are one edit apart.

    Both must have the same digits, and the same text from the last bracket on, so edits lie before it.
    """
    tail = F.when(F.instr("form", "(") > 0, F.concat(F.lit("("), F.substring_index("form", "(", -1))).otherwise("")
    rows = forms.select("form", tail.alias("tail"), F.regexp_replace("form", "[^0-9]", "").alias("digits"))
    rows = rows.withColumn("head", F.expr("left(form, length(form) - length(tail))"))

    places = F.when(F.length("head") > 0, F.sequence(F.lit(1), F.length("head"))).otherwise(F.array().cast("array<int>"))

    def without(i):
        return F.concat(F.substring(F.col("head"), F.lit(1), i - 1), F.substring(F.col("head"), i + 1, F.length("head")))

    def ordered(i):
        a, b = (F.substring(F.col("head"), i + k, F.lit(1)) for k in (0, 1))
        return F.concat(F.substring(F.col("head"), F.lit(1), i - 1), F.least(a, b), F.greatest(a, b),
                        F.substring(F.col("head"), i + 2, F.length("head")))

    def key(kind: str, text: Column, place: Column, whole: bool) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("text"), place.alias("place"), F.lit(whole).alias("whole"))

    none = F.lit(0)
    keys = F.concat(
        F.array(key("shorter", F.col("head"), none, True)),
        F.transform(places, lambda i: key("shorter", without(i), none, False)),
        F.transform(places, lambda i: key("replaced", without(i), i, True)),
        F.transform(F.filter(places, lambda i: i < F.length("head")), lambda i: key("swapped", ordered(i), i, True)))
    keyed = stage(rows.select("form", "tail", "digits", F.inline(keys)), "name_variants")
    group = ["tail", "digits", "kind", "text", "place"]
    # Under "shorter", only the name that is whole is a variant of all others; elsewhere any name is.
    centres = keyed.where("whole").groupBy(*group).agg(F.min("form").alias("centre"))
    return keyed.join(centres, group).where("form <> centre").select(
        F.col("form").alias("u"), F.col("centre").alias("v")).distinct()


def unified_event_names(raw: DataFrame) -> DataFrame:
    """Every event name with its number of results and the name to use for it: the variant with the most results."""
    names = stage(raw.where("event_name IS NOT NULL").groupBy("event_name").agg(
        F.count(F.lit(1)).alias("results")).withColumn("form", comparable(F.col("event_name"))), "event_names")
    groups = components(_variant_links(names.select("form").distinct())).withColumnRenamed("node", "form")
    named = attach(names, groups, ["form"], how="left").withColumn("component", F.coalesce("component", "form"))
    named = stage(named, "named_events")
    best = named.groupBy("component").agg(
        F.min(F.struct((-F.col("results")).alias("n"), "event_name"))["event_name"].alias("unified_name"))
    return attach(named, best, ["component"]).select("event_name", "unified_name", "results")


# Reference SQL (DuckDB): all pairs of names by edit distance, followed from link to link.
UNIFIED_EVENT_NAMES_SQL = r"""
WITH RECURSIVE n AS (
  SELECT event_name, count(*) AS results, trim(regexp_replace(lower(event_name), '\s+', ' ', 'g')) AS form
  FROM race_results WHERE event_name IS NOT NULL GROUP BY event_name),
f AS (SELECT DISTINCT form, regexp_replace(form, '[^0-9]', '', 'g') AS digits, regexp_extract(form, '\([^(]*$') AS tail FROM n),
l AS (SELECT a.form AS u, b.form AS v FROM f a JOIN f b ON a.digits = b.digits AND a.tail = b.tail
      AND abs(length(a.form) - length(b.form)) <= 1 AND damerau_levenshtein(a.form, b.form) <= 1),
r AS (SELECT u, v FROM l UNION SELECT r.u, l.v FROM r JOIN l ON l.u = r.v),
c AS (SELECT u AS form, min(v) AS component FROM r GROUP BY u)
SELECT event_name, first_value(event_name) OVER (PARTITION BY component ORDER BY results DESC, event_name) AS unified_name, results
FROM n JOIN c USING (form)
"""
