"""Tests for the models: holdout accuracy, data leakage, and degenerate inputs."""

from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from platemark.models import queries
from platemark.models.critical_flags import predict_flags
from platemark.models.cuisines import predict_categories
from platemark.models.profiles import FEATURE_COLUMNS, build_risk_profiles
from platemark.models.queries import HOLDOUT_START_DATE
from platemark.models.themes import cluster_violation_themes
from platemark.models.visit_scores import predict_scores
from platemark.models.volumes import forecast_year
from platemark.schemas import RESTAURANT_SCHEMA
from platemark.sources.tables import read_star
from tests.support import (
    to_multiset,
    make_facts_df,
    make_df,
    run_sql,
    make_star_from_facts,
)

LATER = date(2024, 6, 1)


def as_pandas(df):
    return df.toArrow().to_pandas()


def scored_facts(data_dir):
    query = """
        SELECT restaurant_id, inspection_date::TEXT AS day, day[:7] AS month, score
        FROM fact_inspection WHERE score IS NOT NULL AND day <> '1900-01-01'
    """
    return run_sql(data_dir, query).to_pandas()


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_adjusted_scores_solve_the_normal_equations(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    facts = scored_facts(data_dir)
    factors = {"restaurant": facts.restaurant_id, "month": facts.month}
    design = pd.concat(
        {k: pd.get_dummies(v, dtype=float) for k, v in factors.items()}, axis=1
    )
    mean, x = facts.score.mean(), design.to_numpy()
    effects = np.linalg.solve(
        x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (facts.score - mean)
    )

    result = queries.adjusted_scores(spark, data_dir).collect()
    assert {row[:2]: row.facts for row in result} == design.sum().to_dict()
    expected = dict(zip(design.columns, mean + effects))
    assert {row[:2]: row.adjusted_score for row in result} == pytest.approx(
        expected, rel=1e-7
    )


def test_critical_flag_holdout_accuracy_meets_threshold(spark, medium_dir):
    result = as_pandas(queries.predict_critical_flag(spark, medium_dir))
    labelled = result[result.critical_flag.isin(["Critical", "Not Critical"])]
    assert (labelled.critical_flag == labelled.predicted_flag).mean() >= 0.9
    assert result.p_critical.between(0, 1).all()


def test_holdout_flags_do_not_leak_into_training(spark):
    def citation_row(text, flag, **overrides):
        return {"violation_description": text, "critical_flag": flag, **overrides}

    train_rows = [
        citation_row("mice in flour", "Critical"),
        citation_row(None, "Not Critical"),
    ] * 5
    test_rows = [
        citation_row("mice in flour", "Not Critical", inspection_date=LATER)
    ] * 50
    test_rows += [citation_row("", None), citation_row("never seen 😀", "critical")]
    result = predict_flags(
        make_facts_df(spark, train_rows + test_rows), HOLDOUT_START_DATE
    )
    result = result.orderBy("inspection_id").collect()
    assert [row.inspection_id for row in result] == list(range(11, 63))
    assert [row.predicted_flag for row in result[:51]] == ["Critical"] * 50 + [
        "Not Critical"
    ]
    assert 0 < result[-1].p_critical < 1

    fallback_df = predict_flags(make_facts_df(spark, test_rows), HOLDOUT_START_DATE)
    assert to_multiset(fallback_df.select("p_critical", "predicted_flag")) == {
        (0.5, "Critical"): 52
    }


def test_predict_flags_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    citations = [("mice", "Critical"), ("dust", "Not Critical"), ("mice", None)]
    facts = [
        {"violation_description": text, "critical_flag": flag}
        for text, flag in citations
    ]
    (prediction,) = predict_flags(
        make_facts_df(spark, facts), HOLDOUT_START_DATE
    ).collect()
    assert prediction.predicted_flag == "Critical"


def test_cuisine_predictions_beat_majority_class_baseline(spark, medium_dir):
    result = as_pandas(queries.predict_category(spark, medium_dir))
    labelled = result[result.labelled]
    baseline_accuracy = labelled.category.value_counts(normalize=True).iloc[0]
    assert (
        labelled.category == labelled.predicted_category
    ).mean() >= baseline_accuracy + 0.25
    assert result.predicted_category.isin(labelled.category).all()


def test_own_cuisine_label_does_not_leak_into_prediction(spark):
    def predict(rows):
        result = predict_categories(make_df(spark, RESTAURANT_SCHEMA, rows))
        return dict(result.select("restaurant_id", "predicted_category").collect())

    others = [
        ("1", "Ace Broth", "Soup"),
        ("2", "BIG BROTH", "Soup"),
        ("3", "Cy Broth", "Stew"),
    ]
    others += [("4", "Di Broth", "Stew"), ("5", "?", "General")]
    result = {
        predict([*others, ("x", "Own broth", label)])["x"]
        for label in ("Stew", "Pie", None)
    }
    assert result == {"Soup"}
    assert predict([("1", "Ace", "Soup"), ("2", "", "Unknown")]) == {
        "1": None,
        "2": "Soup",
    }


def test_visit_score_predictions_beat_mean_baseline(spark, medium_dir):
    visits = (
        scored_facts(medium_dir)
        .groupby(["restaurant_id", "day"], as_index=False)
        .score.max()
    )
    visits["earlier_visits"] = visits.groupby("restaurant_id").cumcount()
    train = visits[visits.day < "2024"]
    holdout = visits[visits.day >= "2024"]
    result = as_pandas(queries.predict_visit_score(spark, medium_dir))
    result = result.astype({"inspection_date": str})

    assert to_multiset(result.iloc[:, :4].values) == to_multiset(holdout.values)
    error = np.linalg.norm(result.score - result.predicted_score)
    assert error <= 0.9 * np.linalg.norm(holdout.score - train.score.mean())


def test_visit_prediction_ignores_current_and_future_scores(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    zeroed = F.when(F.col("inspection_date") >= HOLDOUT_START_DATE, F.col("score") * 0)
    zeroed_star = star._replace(
        facts=star.facts.withColumn("score", F.coalesce(zeroed, "score"))
    )

    def predict_first_holdout_day(input_star):
        result = predict_scores(input_star, HOLDOUT_START_DATE).collect()
        assert all(0 <= row.predicted_score < float("inf") for row in result)
        return {
            row[0]: row.predicted_score
            for row in result
            if row[1] == HOLDOUT_START_DATE
        }

    expected = predict_first_holdout_day(star)
    assert expected and predict_first_holdout_day(zeroed_star) == pytest.approx(
        expected
    )


def test_first_visit_prediction_is_zero_without_training_data(spark):
    star = make_star_from_facts(spark, [{"inspection_date": LATER, "score": 9}])
    assert predict_scores(star, HOLDOUT_START_DATE).collect() == [
        ("1", LATER, 9, 0, 0.0)
    ]


def test_risk_profile_clusters_are_compact_and_ordered_by_mean_score(spark, medium_dir):
    result = as_pandas(queries.cluster_restaurants(spark, medium_dir))
    features_sql = """
        SELECT restaurant_id, avg(score) AS mean_score, avg(if(critical_flag = 'Critical', 1, 0)),
               avg(if(grade = 'A', 1, 0))
        FROM fact_inspection GROUP BY ALL HAVING mean_score IS NOT NULL
    """
    assert to_multiset(result.iloc[:, :4].values) == to_multiset(
        run_sql(medium_dir, features_sql)
    )

    scaled = (result[FEATURE_COLUMNS] - result[FEATURE_COLUMNS].mean()) / result[
        FEATURE_COLUMNS
    ].std()
    centroids = scaled.groupby(result.profile).mean()
    assert list(centroids.sort_values("mean_score").index) == [1, 2, 3, 4, 5]
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == result.profile).mean() >= 0.95
    assert (
        distances[result.index, result.profile - 1].sum()
        <= 0.4 * (scaled**2).to_numpy().sum()
    )


@pytest.mark.parametrize("scores, profiles", [([4], [1]), ([9, 2, 9, None], [2, 1, 2])])
def test_risk_profiles_handle_fewer_distinct_points_than_clusters(
    spark, scores, profiles
):
    facts = [
        {"restaurant_id": str(key), "score": score} for key, score in enumerate(scores)
    ]
    result = build_risk_profiles(make_facts_df(spark, facts)).orderBy("restaurant_id")
    assert [row.profile for row in result.collect()] == profiles


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    months_sql = """
        SELECT borough, strftime(inspection_date, '%Y-%m')
        FROM fact_inspection JOIN dim_location USING (location_id)
    """
    counts = to_multiset(run_sql(large_dir, months_sql))
    result = queries.forecast_monthly_volume(spark, large_dir).collect()
    assert len(result) == 12 * len({borough for borough, _ in counts})
    assert all(row.actual == counts[row[:2]] for row in result)
    baseline_error = sum(
        abs(row.actual - counts[row[0], row[1].replace("2024", "2023")])
        for row in result
    )
    assert sum(abs(row.actual - row.forecast) for row in result) < 0.8 * baseline_error


def test_forecast_from_one_training_month_is_flat_and_ignores_holdout(spark):
    days = [date(2023, 5, 1)] * 4 + [LATER] * 30 + [date(1900, 1, 1), date(1700, 1, 1)]
    result = forecast_year(
        make_star_from_facts(spark, [{"inspection_date": day} for day in days]), 2024
    )
    assert [row.forecast for row in result.collect()] == pytest.approx([4] * 12)


def test_similar_descriptions_cluster_into_same_theme(spark):
    topics = {
        "pests": [
            "Mice droppings near flour",
            "Mice droppings, bay 7",
            "Fresh mice droppings",
        ],
        "cold": [
            "Cooler above cold limit",
            "Milk above the cold limit",
            "Cold limit broken",
        ],
        "papers": [
            "Permit copy not posted",
            "Old permit copy posted",
            "Permit copy torn",
        ],
        "nothing": ["", "1234", "it is not"],
    }
    facts = [
        {"violation_description": text} for texts in topics.values() for text in texts
    ]
    facts += facts[:1] * 5 + [{}, {"violation_description": "No violation recorded"}]
    result = {
        row[0]: row
        for row in cluster_violation_themes(
            make_facts_df(spark, facts), themes=3
        ).collect()
    }

    themes = {
        topic: {result[text].theme for text in texts} for topic, texts in topics.items()
    }
    assert len(result) == 12 and sorted(map(list, themes.values())) == [
        [0],
        [1],
        [2],
        [3],
    ]
    assert (
        themes["pests"] == {1} and "mice" in result["Fresh mice droppings"].theme_label
    )


def test_description_with_appended_note_shares_theme_with_standard_text(
    spark, medium_dir
):
    result = queries.group_violation_texts(spark, medium_dir).collect()
    standard_themes = {row[0]: row.theme for row in result if row.citations >= 10}
    match_counts = Counter(
        row.theme == theme
        for row in result
        for standard_text, theme in standard_themes.items()
        if row[0] != standard_text and row[0].startswith(standard_text)
    )
    assert match_counts[True] > 100 and match_counts[True] >= 0.8 * match_counts.total()


def test_infers_theme_count_when_some_texts_in_a_theme_share_no_tokens(spark):
    parts = [
        (["Mice", "Ants", "Moths"], ["nest nearby", "crawl about", "left droppings"]),
        (["Milk", "Custard", "Fish"], ["sat warm", "cooled slowly", "thawed badly"]),
        (
            ["Permit", "Chart", "Logbook"],
            ["expired lately", "went missing", "stays hidden"],
        ),
        (["Sink", "Gully", "Tap"], ["drips steadily", "smells foul", "needs plumbing"]),
    ]
    topics = [
        [" ".join(pair) for pair in product(*topic_parts)] for topic_parts in parts
    ]
    facts = [{"violation_description": text} for texts in topics for text in texts]
    result = {
        row[0]: row.theme
        for row in cluster_violation_themes(make_facts_df(spark, facts)).collect()
    }
    themes = [list({result[text] for text in texts}) for texts in topics]
    assert sorted(themes) == [[1], [2], [3], [4]]


def make_synthetic_words(start, count):
    return [
        "z" + "".join(chr(97 + int(d)) for d in str(i))
        for i in range(start, start + count)
    ]


def test_frequent_description_gets_own_theme_with_large_vocabulary(spark):
    rare_texts = [" ".join(make_synthetic_words(40 * i, 40)) for i in range(140)]
    facts = [
        {"violation_description": text}
        for text in ["Grease trap overflows"] * 5000 + rare_texts
    ]
    result = {
        row[0]: row
        for row in cluster_violation_themes(make_facts_df(spark, facts)).collect()
    }
    assert result["Grease trap overflows"][1:] == (5000, 1, "grease, overflows, trap")
    assert all(
        result[text].theme > 1 and result[text].theme_label for text in rare_texts
    )


def test_recovers_forty_synthetic_themes(spark):
    vocabularies = [make_synthetic_words(6 * i, 6) for i in range(40)]
    topics = [
        [" ".join(pair) for pair in product(vocab[:3], vocab[3:])]
        for vocab in vocabularies
    ]
    facts = [{"violation_description": text} for texts in topics for text in texts]
    result = {
        row[0]: row.theme
        for row in cluster_violation_themes(make_facts_df(spark, facts)).collect()
    }
    themes = [list({result[text] for text in texts}) for texts in topics]
    assert sorted(themes) == [[theme] for theme in range(1, 41)]


def test_descriptions_with_identical_tokens_form_one_theme(spark):
    facts = make_facts_df(
        spark, [{"violation_description": text} for text in ("dust", "Dust, 5")]
    )
    assert to_multiset(
        cluster_violation_themes(facts).select("theme", "theme_label")
    ) == {(1, "dust"): 2}
