"""Tests for model accuracy on held-out films and behaviour with little training data."""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd
import pytest

from martflow.plans import learning
from tests.comparison import query_model, collect_sorted
from tests.inputs import SourceFolder, details, make_named_entities, nomination
from tests.probes import settings

MODELS = [getattr(learning, name) for name in learning.__all__]

AWARD_WINNERS_SQL = """
    SELECT id FROM films
    JOIN wins ON award_title = original_title AND award_year = release_date[1:4]
"""
NO_WORD_OVERVIEWS_SQL = (
    r"SELECT id FROM films WHERE regexp_full_match(overview, '[^\pL\pM\pN]+')"
)


def join_ground_truth(result_df, source: str) -> pd.DataFrame:
    films = pd.DataFrame(query_model(source, "SELECT id AS id_filme, * FROM films"))
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(films, how="outer", on="id_filme", validate="1:1")
    )


def expected_split(films: pd.DataFrame, is_labelled) -> np.ndarray:
    return np.where(
        is_labelled, np.where(films.id % 5 == 0, "test", "train"), "unlabelled"
    )


def test_genre_prediction_beats_majority_class_baseline(spark, medium_source, lake):
    films = join_ground_truth(
        learning.genre_prediction(spark, medium_source, lake.root), medium_source
    )
    assert (films.genre.notna() == (films.overview.str.len() > 0)).all()
    films = films.dropna(subset="genre")
    assert (films.split == expected_split(films, films.genre_names.str.len() > 0)).all()
    test_set = films[films.split == "test"]
    hit_rate = np.mean(
        [film.genre in film.genre_names for film in test_set.itertuples()]
    )
    report = lake.last_report("genre_prediction")
    assert report["hit_rate"] == pytest.approx(hit_rate)
    assert hit_rate >= 0.65 > report["commonest_genre_hit_rate"]


def test_revenue_rmse_beats_mean_baseline(spark, medium_source, lake):
    films = join_ground_truth(
        learning.revenue_estimation(spark, medium_source, lake.root), medium_source
    )
    assert np.isfinite(films.log_revenue).all()
    assert (films.split == expected_split(films, films.revenue > 0)).all()
    train_set = films[films.split == "train"]
    test_set = films[films.split == "test"]
    rmse, baseline_rmse = (
        np.sqrt(np.mean((estimate - np.log(test_set.revenue)) ** 2))
        for estimate in (test_set.log_revenue, np.log(train_set.revenue).mean())
    )
    report = lake.last_report("revenue_estimation")
    assert (report["rmse"], report["constant_rmse"]) == pytest.approx(
        (rmse, baseline_rmse)
    )
    assert rmse <= 0.7 * baseline_rmse


def test_award_prediction_meets_roc_auc_threshold(spark, medium_source, lake):
    result_df = learning.award_win_prediction(spark, medium_source, lake.root)
    films = join_ground_truth(result_df, medium_source)
    assert films.chance.between(0, 1).all()
    test_set = films[films.id % 5 == 0]
    positive_scores, negative_scores = (
        test_set.chance[test_set.won == label].to_numpy() for label in (True, False)
    )
    auc = np.mean(positive_scores[:, None] > negative_scores)
    assert auc >= 0.72
    assert lake.last_report("award_win_prediction")["area_under_roc"] == pytest.approx(
        auc, 0.01
    )
    assert set(films.id[films.won]) == {
        row["id"] for row in query_model(medium_source, AWARD_WINNERS_SQL)
    }


def test_clusters_are_compact_and_report_distance_to_centroid(spark, small_source):
    films = join_ground_truth(learning.film_segments(spark, small_source), small_source)
    feature_cols = ["runtime", "vote_average", "popularity", "vote_count"]
    assert (films.segment.notna() == (films[feature_cols] > 0).all(axis=1)).all()
    films = films.dropna(subset="segment")
    features = films[feature_cols[:2]].join(np.log(films[feature_cols[2:]]))
    features = (features - features.mean()) / features.std(ddof=0)
    distances = np.linalg.norm(
        features - features.groupby(films.segment).transform("mean"), axis=1
    )
    assert films.distance.to_numpy() == pytest.approx(distances)
    assert set(films.segment) == set(range(8))
    assert np.mean(distances**2) <= 1.7


def test_themes_recover_synthetic_topics_at_end_of_long_synopses(spark, source):
    rng, num_topics = Random(9), 12

    def make_synopsis(topic: int) -> str:
        topic_words = (f"subject{topic}word{word}" for word in rng.sample(range(12), 6))
        return "Once upon a time. " * 200 + " ".join(topic_words)

    films = [
        details(film_id, overview=make_synopsis(film_id % num_topics))
        for film_id in range(360)
    ]
    result_df = learning.synopsis_themes(
        spark, source.add(film_details=[*films, details(999)])
    )
    top_themes = collect_sorted(result_df.where("place = 1"), "id_filme", "theme_words")
    assert [film_id for film_id, _ in top_themes] == list(range(360))
    assert (
        np.mean(
            [
                f"subject{film_id % num_topics}word" in words
                for film_id, words in top_themes
            ]
        )
        >= 0.75
    )


@pytest.mark.parametrize(("count", "rare_words"), [(1, 0), (29, 0), (900, 30)])
def test_top_theme_matches_film_topic(spark, source, count, rare_words):
    rng = Random(1)
    topics = ["ghost", "heist", "wedding"]

    def make_synopsis(film_id: int) -> str:
        topic_words = (
            f"{topics[film_id % 3]}{word}" for word in rng.choices(range(8), k=12)
        )
        return " ".join(
            [
                "the",
                *topic_words,
                *(f"rare{film_id}x{word}" for word in range(rare_words)),
            ]
        )

    films = [
        details(film_id, overview=make_synopsis(film_id)) for film_id in range(count)
    ]
    path = source.add(film_details=[*films, details(count, overview="...")])
    top_themes_df = learning.synopsis_themes(spark, path, themes=3).where("place = 1")
    *rows_with_words, row_without_words = collect_sorted(
        top_themes_df, "id_filme", "theme_words"
    )
    assert [film_id for film_id, _ in rows_with_words] == list(
        range(count)
    ) and row_without_words == (count, None)
    assert (
        np.mean([topics[film_id % 3] in words for film_id, words in rows_with_words])
        >= 0.9
    )


def test_every_sample_film_with_a_synopsis_has_a_theme(spark, medium_source):
    top_themes_df = learning.synopsis_themes(spark, medium_source).where("place = 1")
    expected = query_model(
        medium_source, "SELECT id FROM films WHERE overview <> '' ORDER BY id"
    )
    assert collect_sorted(top_themes_df, "id_filme") == [
        (film["id"],) for film in expected
    ]


def test_themes_are_independent_of_partitioning(spark, source):
    rng = Random(4)

    def make_synopsis(topic: int) -> str:
        return " ".join(
            f"word{topic * 5 + word}" for word in rng.choices(range(9), k=12)
        )

    path = source.add(
        film_details=[details(n, overview=make_synopsis(n % 4)) for n in range(200)]
    )
    baseline = collect_sorted(learning.synopsis_themes(spark, path, themes=4))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {**no_coalesce_conf, "spark.sql.shuffle.partitions": "19"}):
        repartitioned = collect_sorted(learning.synopsis_themes(spark, path, themes=4))
    assert [row[:-1] for row in repartitioned] == [row[:-1] for row in baseline]
    assert [row[-1] for row in repartitioned] == pytest.approx(
        [row[-1] for row in baseline], abs=1e-3
    )


def test_genre_prediction_learns_from_rare_words_in_large_vocabulary(
    spark, source, lake
):
    def make_film(film_id: int) -> dict:
        # Each filler word appears in ten films across genres; each predictive word in five films of one genre.
        filler_words = (f"filler{film_id // 10}x{word}" for word in range(90))
        predictive_words = (f"telling{film_id % 1399}x{word}" for word in range(12))
        genres = make_named_entities(f"Genre {film_id % 1399 % 2}")
        return details(
            film_id,
            overview=" ".join([*filler_words, *predictive_words]),
            genres=genres,
        )

    path = source.add(film_details=[make_film(film_id) for film_id in range(7_000)])
    learning.genre_prediction(spark, path, lake.root)
    assert lake.last_report("genre_prediction")["hit_rate"] >= 0.9


def write_labelled_films(output_dir, resampled_label: str | None) -> str:
    """Write a deterministic film dataset, optionally resampling one label for the held-out films."""
    films, nominations = [], []
    for film_id in range(60):
        rngs = {
            field: Random(
                f"{film_id} {field} {field == resampled_label and film_id % 5 == 0}"
            )
            for field in ("plot", "genre", "revenue", "award")
        }
        fields = {
            "release_date": "2001-05-05",
            "overview": " ".join(
                rngs["plot"].choices(["ghost", "wedding", "heist", "spy"], k=2)
            ),
            "budget": rngs["plot"].randint(0, 999),
            "genres": make_named_entities(rngs["genre"].choice("AB")),
            "revenue": rngs["revenue"].randint(1, 10**6),
        }
        films.append(details(film_id, **fields))
        nominations.append(
            nomination(f"Film {film_id}", rngs["award"].choice(["True", "False"]))
        )
    return SourceFolder(output_dir).add(
        film_details=films, award_nominations=nominations
    )


@pytest.mark.parametrize(
    ("job", "label", "prediction"),
    [
        (learning.genre_prediction, "genre", "genre"),
        (learning.revenue_estimation, "revenue", "log_revenue"),
        (learning.award_win_prediction, "award", "chance"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, job, label, prediction
):
    sources = write_labelled_films(tmp_path / "usual", None), write_labelled_films(
        tmp_path / "other", label
    )
    baseline, resampled = (
        dict(collect_sorted(job(spark, path), "id_filme", prediction))
        for path in sources
    )
    assert baseline == pytest.approx(resampled)


@pytest.mark.parametrize("job", MODELS)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).isEmpty()


@pytest.mark.parametrize("job", MODELS)
def test_missing_and_invalid_values_produce_no_unexpected_nulls(
    spark, unruly_source, job
):
    films = job(spark, unruly_source).toArrow().to_pandas()
    films_without_themes = (
        query_model(unruly_source, NO_WORD_OVERVIEWS_SQL)
        if job is learning.synopsis_themes
        else []
    )
    assert set(films.id_filme[films.isna().any(axis=1)]) == {
        film["id"] for film in films_without_themes
    }


@pytest.mark.parametrize("film", [1, 5], ids=["training", "held_out"])
def test_models_handle_single_film_input(spark, source, film):
    fields = {
        "runtime": 90,
        "vote_average": 7.0,
        "vote_count": 3,
        "popularity": 1.0,
        "revenue": 1,
    }
    path = source.add(
        film_details=[
            details(film, overview="Hi", genres=make_named_entities("Drama"), **fields)
        ]
    )
    in_train_set = film % 5 != 0
    assert learning.genre_prediction(spark, path).first().genre == (
        "Drama" if in_train_set else None
    )
    assert learning.revenue_estimation(spark, path).first().log_revenue == (
        0 if in_train_set else None
    )
    assert learning.award_win_prediction(spark, path).first().chance == 0
    assert collect_sorted(learning.film_segments(spark, path)) == [(film, 0, 0.0)]
