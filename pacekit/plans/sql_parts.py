"""SQL fragments shared by the reference queries (DuckDB dialect) that test the jobs.

Each job module keeps the reference SQL for what it computes as a top-level
constant next to the job; these fragments spell out the shared parsing rules.
"""

# athlete_avg_speed text to FLOAT: a decimal number, surrounding white space ignored.
SPEED = (
    r"CAST(NULLIF(regexp_extract(athlete_avg_speed, "
    r"'^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1), '') AS FLOAT)"
)

# First unsigned decimal of the distance label, as FLOAT.
DISTANCE_KM = r"CAST(NULLIF(regexp_extract(event_distance, '([0-9]+(?:\.[0-9]+)?)', 1), '') AS FLOAT)"

BIRTH_YEAR = "CAST(trunc(athlete_birth_year) AS INTEGER)"

# race_results with the speed parsed; every other column as stored.
SPEED_RESULTS = f"""
SELECT result_id, event_year, event_dates, event_name, event_distance, event_num_finishers,
       athlete_performance, athlete_club, athlete_country, athlete_birth_year, athlete_gender,
       athlete_age_category, {SPEED} AS athlete_avg_speed, athlete_id
FROM race_results
"""

# Rank within the edition, fastest first, NULL speeds last.
EDITION_RANK = (
    "CAST(rank() OVER (PARTITION BY event_name, event_year "
    "ORDER BY athlete_avg_speed DESC NULLS LAST) AS INTEGER)"
)


def band(diff: str) -> str:
    """Performance band of a difference from the category mean."""
    starts = {">= 1": "Above Average", ">= -1": "Average", ">= -2": "Below Average"}
    cases = "".join(f" WHEN {diff} {start} THEN '{label}'" for start, label in starts.items())
    return f"CASE WHEN {diff} > 2 THEN 'Exceptional'{cases} ELSE 'Needs Improvement' END"
