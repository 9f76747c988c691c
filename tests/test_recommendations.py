"""Artist recommendations on made-up listeners with clear tastes."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit.plans import recommendations

COLUMNS = "user_id string, artist string, plays long"


def test_tastes_beat_popularity_on_held_out_plays(spark):
    # Listeners of five tastes, each with twelve artists of their own; all of them know one star.
    pairs = [(u, a) for u in range(150) for a in range(60) if a % 5 == u % 5]
    held_out = {(str(u), f"artist {a}") for u, a in pairs if (u + a // 5) % 4 == 0}
    kept = [(str(u), f"artist {a}") for u, a in pairs]
    rows = [(u, a, 1 + len(a) % 3) for u, a in kept if (u, a) not in held_out] + [(str(u), "star", 9) for u in range(0, 150, 2)]
    found = recommendations.build_recommendations(spark.createDataFrame(rows, COLUMNS), top=3, groups=5, candidates=30).collect()
    known = {row[:2] for row in rows}
    offers = {(r.user_id, r.artist) for r in found}
    assert not offers & known and len(offers) == len(found)
    assert {r["rank"] for r in found} == {1, 2, 3}
    # Of 49 unheard artists or more, three are right; popularity knows only the star.
    assert len(offers & held_out) > 0.8 * len(held_out)


def test_plays_per_listener_and_tables_without_plays(spark):
    log = spark.createDataFrame(
        [("NextSong", "1", "A", 1, 1, 5), ("NextSong", "1", "A", 1, 1, 5), ("NextSong", "", "A", 1, 2, 5), ("Home", "1", "B", 1, 3, 5), ("NextSong", "2", None, 1, 4, 5)],
        "page string, userId string, artist string, sessionId long, itemInSession int, ts long",
    )
    assert [tuple(r) for r in recommendations.listener_artists(log).collect()] == [("1", "A", 1)]
    assert recommendations.build_recommendations(recommendations.listener_artists(log.where(F.lit(False)))).collect() == []
    assert recommendations.build_recommendations(recommendations.listener_artists(log)).collect() == []
