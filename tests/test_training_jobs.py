import logging

import numpy as np
import pytest

from cabstand import cli
from cabstand.models.registry import ModelRegistry
from cabstand.operators.features import add_completed_trip_features
from cabstand.operators.splits import VALIDATION, in_subset
from cabstand.queries import inputs, places, training
from cabstand.schema import HUB_FEATURES, STUDY_FEATURES
from cabstand.sources.parquet import read_parquet
from tests.builders import (
    NAN,
    make_arrow_table,
    save,
    make_df,
    make_trip,
    collect_sorted_tuples,
    values,
    generate_trips,
)


@pytest.mark.parametrize(
    "uri", ["models:/eta/1", "models:/eta/latest", "runs:/none", "eta"]
)
def test_loading_unknown_model_raises_lookup_error(spark, tmp_path, uri):
    with pytest.raises(LookupError, match="no model"):
        ModelRegistry(spark, str(tmp_path)).load(uri)


def test_cli_runs_end_to_end_from_csv_to_predictions(spark, tmp_path, capsys):
    make_arrow_table(generate_trips(400)).to_pandas().to_csv(
        tmp_path / "trips.csv", index=False
    )
    edge_case_trips = [
        make_trip("far", dropoff_latitude=43.24),
        make_trip("lost", pickup_latitude=NAN),
    ]
    save(tmp_path / "incoming.parquet", [make_trip("near"), *edge_case_trips])

    def run_cli(command):
        cli.main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out.strip()

    run_cli("convert --input @trips.csv --output @trips.parquet")
    run_cli("build-store --input @trips.parquet --store @store")
    assert "t17" in run_cli("query --store @store --where id='t17'")
    uri = run_cli(
        "train --store @store --registry @models --n-estimators 60 --register-as eta"
    )
    output_path = run_cli(
        f"score --input @incoming.parquet --models @models --version {uri} --output @out"
    )
    predictions = dict(
        read_parquet(spark, output_path).select("id", "pred_trip_duration").collect()
    )
    assert predictions["near"] == pytest.approx(850, rel=0.15)
    assert predictions["far"] > predictions["near"] and np.isfinite(predictions["lost"])


@pytest.fixture(scope="module")
def stored(spark, built_tables):
    return inputs.load_store_trips(spark, built_tables).toPandas()


def test_linear_baseline_matches_least_squares_fit_on_training_set(spark, built_tables):
    features_df = (
        inputs.load_study_trips(spark, built_tables)
        .select("id", *STUDY_FEATURES)
        .distinct()
    )
    scored_pdf = (
        training.linear_regression(spark, built_tables)
        .join(features_df, "id")
        .toPandas()
    )
    is_train = scored_pdf.subset == "train"
    design_matrix = scored_pdf[list(STUDY_FEATURES)].assign(one=1).astype(float)
    design_matrix = design_matrix.fillna(design_matrix[is_train].mean())
    expected = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[is_train], scored_pdf.trip_duration[is_train])[
            0
        ]
    )
    assert np.abs(scored_pdf.pred_trip_duration - expected).max() < 1e-3


def test_distance_dominates_random_forest_feature_importance(spark, built_tables):
    importances = dict(
        training.feature_importance(spark, built_tables).drop("rank_no").collect()
    )
    assert importances.keys() == set(STUDY_FEATURES)
    assert importances["haversine_km"] + importances["manhattan_km"] > 0.6
    assert importances["pickup_hour"] > importances["passenger_count"]


def test_saved_hub_models_score_every_new_trip(spark, small_tables):
    scored_pdf = training.hub_model_inference(spark, small_tables).toPandas()
    reference_df = inputs.load_study_trips(spark, small_tables).where(
        "haversine_km BETWEEN 0.5 AND 8"
    )
    [mean_duration] = reference_df.groupBy().avg("trip_duration").first()
    hubs_df = places.assign_geohubs(spark, small_tables).select("id", *HUB_FEATURES)
    assert set(scored_pdf.model) == {
        "linear_regression",
        "random_forest",
        "gbt_log_target",
    }
    for _, model_pdf in scored_pdf.groupby("model"):
        assert sorted(
            model_pdf[hubs_df.columns].itertuples(index=False)
        ) == collect_sorted_tuples(hubs_df)
        typical_pdf = model_pdf[model_pdf.haversine_km.between(0.5, 8)]
        assert np.isfinite(model_pdf.pred_trip_duration).all()
        assert typical_pdf.pred_trip_duration.corr(typical_pdf.haversine_km) > 0.75
        assert typical_pdf.pred_trip_duration.mean() == pytest.approx(
            mean_duration, rel=0.2
        )
