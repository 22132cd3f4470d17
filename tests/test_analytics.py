"""Check graph, spatial, ranking, raking, sketch and ML results against brute force or held-out data."""

import math
import random
import shutil
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rowgraft import Extract
from rowgraft.analytics import models, sketches
from rowgraft.analytics.raking import rake
from rowgraft.errors import ConfigurationError
from rowgraft.functions.geo import EARTH_RADIUS_METRES
from rowgraft.operators.groups import find_connected_components
from rowgraft.operators.nearest import attach_nearest
from rowgraft.operators.ranking import add_quantile_bands
from rowgraft.queries import areas, cohort, reports
from rowgraft.queries.common_sql import HIERARCHY, COHORT_WITH_AREAS
from tests.comparing import to_multiset, fetch_rows


def haversine_metres(origin: tuple, destination: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
    cos_lat_product = math.cos(lat1) * math.cos(lat2)
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlon = math.sin((lon2 - lon1) / 2)
    half_chord = math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
    return 2 * EARTH_RADIUS_METRES * math.asin(min(half_chord, 1))


@pytest.mark.usefixtures("any_size")
def test_connected_components_match_brute_force(table):
    rng = random.Random(1)
    chain = rng.sample(range(100, 170), 70)
    edges = [
        (member, f"chain {i + offset}")
        for i, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(rng.randint(-40, 40), f"number {rng.randint(0, 60)}") for _ in range(90)]
    edges += [(member, "catch-all") for member in range(200, 260)]
    edges += [
        (300, None),
        (301, None),
        (None, "catch-all"),
        (None, "chain 3"),
        *edges[:5],
    ]

    components = {member: {member} for member, _ in edges if member is not None}
    for member, key in edges:
        for other, other_key in edges:
            if None not in (member, other, key) and key == other_key:
                merged = components[member] | components[other]
                components.update(dict.fromkeys(merged, merged))

    result_df = find_connected_components(
        table("member int, shared string", *edges), "member", "shared"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (member, min(component), len(component))
            for member, component in components.items()
        ]
    )


@pytest.mark.parametrize("points_per_cube", [1000, 12], ids=["sparse", "crowded"])
def test_nearest_neighbour_matches_brute_force(table, points_per_cube):
    rng = random.Random(2)

    def sample_cluster(
        lat: float, lon: float, stddev: float, count: int
    ) -> list[tuple]:
        return [
            (
                min(90, rng.gauss(lat, stddev)),
                (rng.gauss(lon, stddev) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    def sample_points(count: int) -> list[tuple]:
        town = sample_cluster(52, -1, 0.01, count)
        centre = sample_cluster(52, -1, 0.0004, count)
        return [
            *town,
            *centre,
            *sample_cluster(0, 180, 0.004, 20),
            *sample_cluster(89.998, 0, 0.004, 20),
        ]

    points = [(*coords, f"L{rng.randint(10, 99)}") for coords in sample_points(120)]
    points += [
        (10.0, 0.001, "tie B"),
        (10.0, -0.001, "tie A"),
        (10.0, 0.0, None),
        (95.0, 0.0, "X"),
    ]
    query_points = [
        *sample_points(60),
        (10.0, 0.0),
        (10.0, 0.0),
        (30.0, 30.0),
        points[0][:2],
    ]
    invalid_points = [(None, 0.0), (95.0, 0.0)]

    def find_nearest_lsoa(coords: tuple) -> str | None:
        valid_points = [point for point in points if point[2] and abs(point[0]) <= 90]
        metres, code = min(
            (haversine_metres(coords, point[:2]), point[2]) for point in valid_points
        )
        return code if metres <= 500 else None

    result_df = attach_nearest(
        table("latitude double, longitude double", *query_points, *invalid_points),
        table("latitude double, longitude double, lsoa string", *points),
        "lsoa",
        500,
        points_per_cube,
    )
    expected = [(*coords, find_nearest_lsoa(coords)) for coords in query_points]
    assert (10.0, 0.0, "tie A") in expected
    assert to_multiset(result_df) == to_multiset(
        [*expected, *((*coords, None) for coords in invalid_points)]
    )


@pytest.mark.parametrize("count", [0, 1, 500])
def test_quantile_bands_match_brute_force(table, count):
    rng = random.Random(3)
    values = [rng.choice([7.0, float(rng.randint(-50, 50))]) for _ in range(count)]
    df = table("v double", (None,), *((value,) for value in values))
    ranks = [sum(other < value for other in values) for value in values]
    expected = [
        (value, rank, 1 + 5 * rank // count)
        for value, rank in zip(values, ranks, strict=True)
    ]
    banded_df = add_quantile_bands(df, "v", 5, below="lower", band="fifth")
    assert to_multiset(banded_df) == to_multiset([(None, None, None), *expected])


def test_raking_matches_row_level_proportional_fitting(table):
    rng = random.Random(4)
    records = [(n, *map(rng.choice, ["AABC", [1, 2, 3], "xy"])) for n in range(80)]
    margins = {
        "area string": {"A": 50, "B": 20, "C": 25, "unused": 5},
        "decile int": {1: 30, 2: 30, 3: 35, 4: 5},
        "band string": {"x": 80, "y": 20},
    }
    weights = [1.0] * len(records)
    for _ in range(3):
        for col_index, targets in enumerate(margins.values(), start=1):
            sums = defaultdict(float)
            for record in records:
                sums[record[col_index]] += weights[record[0]]
            for record in records:
                weights[record[0]] *= (
                    targets[record[col_index]] / sums[record[col_index]]
                )

    area_df, decile_df, band_df = (
        table(f"{key}, target int", *margins[key].items()) for key in margins
    )
    df = table(f"n int, {', '.join(margins)}", *records)
    raked_df = rake(
        df, "area", area_df, {"decile": decile_df, "band": band_df}, sweeps=3
    )
    assert [row.weight for row in raked_df.orderBy("n").collect()] == pytest.approx(
        weights
    )


def test_raking_rejects_high_cardinality_margins(spark):
    df = spark.range(20_000).selectExpr("id AS area", "id AS kind", "1 AS target")
    with pytest.raises(ConfigurationError, match="combinations"):
        rake(df.drop("target"), "area", df.drop("kind"), {"kind": df}, sweeps=1)


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(200_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare' WHEN id % 4 = 2 THEN 'hot' "
        "WHEN id % 4 = 3 THEN NULL ELSE string(id) END AS k"
    )
    hot_keys = dict(sketches.find_hot_keys(keys_df, "k", 0.0075).collect())
    assert hot_keys == pytest.approx({"": 2000, "hot": 50_000}, abs=150)
    assert sketches.find_hot_keys(keys_df.where("k IS NULL"), "k", 0.0075).isEmpty()


def test_approx_frequent_keys_match_exact_counts_within_tolerance(
    spark, untidy_extract
):
    actual = reports.approx_frequent_keys(spark, untidy_extract).collect()
    for name, key in {"cohort": "pc", "street_crimes": "lsoa_code"}.items():
        counts = Counter(
            value
            for (value,) in fetch_rows(untidy_extract, f"SELECT {key} FROM {name}")
        )
        del counts[None]
        estimates = {
            row.key_value: row.estimated_rows for row in actual if row.dataset == name
        }
        tolerance = 0.005 * counts.total()
        assert {value for value in counts if counts[value] >= 2 * tolerance} <= set(
            estimates
        )
        assert all(counts[value] >= tolerance for value in estimates)
        assert all(
            abs(estimate - counts[value]) <= tolerance
            for value, estimate in estimates.items()
        )


@pytest.mark.parametrize("extract", ["untidy_extract", "large_extract"])
def test_approx_people_per_area_is_within_five_percent(spark, request, extract):
    extract_dir = request.getfixturevalue(extract)
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{level}', {area}, count(*), count(DISTINCT identifier)
            FROM {COHORT_WITH_AREAS} WHERE {area} IS NOT NULL GROUP BY ALL"""
        for level, area in {"msoa": "msoa", "lad": "lad", "all": "'all'"}.items()
    )
    actual = sorted(cohort.approx_people_per_area(spark, extract_dir).collect())
    for row, (*exact_fields, distinct_count) in zip(
        actual, sorted(fetch_rows(extract_dir, exact_sql)), strict=True
    ):
        assert [row.level, row.area, row.records] == exact_fields
        assert abs(row.people - distinct_count) <= max(0.05 * distinct_count, 2)


@pytest.mark.parametrize("extract", ["untidy_extract", "large_extract"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, extract):
    extract_dir = request.getfixturevalue(extract)
    exact_sql = f"""
        SELECT imd_decile, list(systolic ORDER BY systolic) FROM measurements
        LEFT JOIN (SELECT DISTINCT ON (identifier) identifier, pc FROM cohort ORDER BY record_id)
            USING (identifier)
        LEFT JOIN {HIERARCHY} USING (pc) LEFT JOIN deprivation ON lsoa_code = lsoa
        WHERE systolic IS NOT NULL GROUP BY ALL"""
    readings = dict(fetch_rows(extract_dir, exact_sql))
    actual = cohort.approx_measure_quantiles(spark, extract_dir).collect()
    assert to_multiset([row[:2] for row in actual]) == to_multiset(
        [(key, len(readings[key])) for key in readings]
    )
    for row in actual:
        values = readings[row.imd_decile]
        for name, quantile in cohort.QUANTILES.items():
            min_index = max(0, math.ceil((quantile - 0.01) * len(values)) - 2)
            assert (
                row[name]
                in values[min_index : math.floor((quantile + 0.01) * len(values)) + 1]
            )


def test_census_shares_require_positive_total_in_every_file(table):
    census_df = table(
        "oa string, file_name string, cells array<double>",
        *(
            ("whole", "a", [4.0, 1.0, None]),
            ("whole", "b", [2.0, 1.0]),
            ("whole", "c", [0.0]),
        ),
        *(
            ("empty", "a", [0.0, 1.0, 1.0]),
            ("empty", "b", [2.0, 1.0]),
            ("part", "b", [2.0, 1.0]),
        ),
    )
    assert to_multiset(
        models.compute_census_shares(census_df, ["a", "b"])
    ) == to_multiset([("whole", [0.25, 0.0, 0.5])])
    assert models.cluster_areas(
        models.compute_census_shares(census_df, ["a", "c"]), 8
    ).isEmpty()


def test_area_clusters_explain_at_least_half_of_variance(
    spark, small_extract, tmp_path
):
    clusters_df = areas.area_clusters(spark, small_extract, tmp_path)
    shares_df = models.compute_census_shares(
        Extract(spark, small_extract).census_rows(), areas.CLUSTER_FILES
    )
    assert (
        spark.read.parquet(str(tmp_path / "area_clusters")).count() == shares_df.count()
    )
    members = defaultdict(list)
    for row in clusters_df.join(shares_df, "oa").collect():
        members[row.cluster].append(row.shares)

    def sum_squared_deviations(points: list) -> float:
        return np.var(points, axis=0).sum() * len(points)

    assert sorted(members) == list(range(areas.CLUSTERS))
    assert sum(
        map(sum_squared_deviations, members.values())
    ) <= 0.5 * sum_squared_deviations(sum(members.values(), []))


def test_income_imputation_fills_only_missing_values(spark, large_extract):
    income = areas.impute_area_income(spark, large_extract).toPandas()
    published = income[~income.imputed]
    imputed = income[income.imputed]
    assert income.msoa.is_unique and income.predicted.notna().all() and len(imputed) > 0
    assert imputed.published.isna().all() and imputed.total_income.equals(
        imputed.predicted
    )
    assert published.total_income.equals(published.published)
    mse = ((published.predicted - published.published) ** 2).mean()
    assert mse <= 0.5 * published.published.var(ddof=0)


def test_imputation_recovers_held_out_values(spark):
    features_df = spark.range(200).selectExpr(
        "id",
        "if(id = 7, NULL, id % 17) AS a",
        "id % 5 AS b",
        "double(NULL) AS never_given",
    )
    ground_truth = 100.0 + 3 * F.coalesce("a", F.lit(8)) - 2 * F.col("b")
    masked_df = features_df.withColumn(
        "published", F.when(F.col("id") % 4 != 0, ground_truth)
    )
    imputed_df = models.impute_by_regression(
        masked_df, ["a", "b", "never_given"], "published"
    )
    assert (
        imputed_df.agg(F.max(F.abs(F.col("predicted") - ground_truth))).first()[0] < 1
    )
    unlabelled_df = models.impute_by_regression(
        masked_df.where("published IS NULL"), ["a", "b"], "published"
    )
    assert to_multiset(unlabelled_df.select("predicted")) == to_multiset([(None,)] * 50)


def test_risk_model_generalizes_to_temporal_holdout(spark, large_extract, tmp_path):
    scores_df = cohort.readmission_risk_model(spark, large_extract, tmp_path)
    labels_df = (
        Extract(spark, large_extract).table("cohort").select("record_id", "readmitted")
    )
    scored = labels_df.join(scores_df, "record_id", "left").toPandas()
    assert scored.record_id.is_unique and scored.risk.between(0, 1).all()

    holdout = scored[scored.split == "test"]
    was_readmitted = holdout.readmitted.astype(bool)
    positives = was_readmitted.sum()
    negatives = (~was_readmitted).sum()
    concordant_pairs = (
        holdout.risk.rank()[was_readmitted].sum() - positives * (positives + 1) / 2
    )
    assert concordant_pairs / (positives * negatives) >= 0.70
    assert abs(holdout.risk.mean() - was_readmitted.mean()) <= 0.08

    loaded_model = PipelineModel.load(str(tmp_path / "readmission_model"))
    rescored_df = models.score_risk(
        loaded_model, cohort.build_risk_features(Extract(spark, large_extract))
    )
    assert to_multiset(rescored_df.select("record_id", "risk")) == to_multiset(
        scores_df.select("record_id", "risk")
    )


def test_holdout_labels_do_not_leak_into_risk_scores(spark, untidy_extract, tmp_path):
    source_extract = Extract(spark, untidy_extract)
    shutil.copytree(
        untidy_extract, tmp_path / "flipped", ignore=shutil.ignore_patterns("cohort.*")
    )
    flipped_label = F.expr(
        f"if(ref_date < DATE '{cohort.TEST_START_DATE}', readmitted, NOT readmitted)"
    )
    flipped_extract = Extract(spark, tmp_path / "flipped")
    source_extract.table("cohort").withColumn(
        "readmitted", flipped_label
    ).write.parquet(flipped_extract.path("cohort").path)

    baseline, flipped = (
        cohort.readmission_risk_model(spark, extract.folder.path)
        .orderBy("record_id")
        .toPandas()
        for extract in (source_extract, flipped_extract)
    )
    assert (
        len(baseline) == source_extract.table("cohort").count()
        and baseline.risk.between(0, 1).all()
    )
    assert set(baseline.split) == {"train", "test", "unlabelled"}
    assert baseline.risk.tolist() == pytest.approx(flipped.risk.tolist())


def test_area_models_cover_every_area_of_an_untidy_extract(spark, untidy_extract):
    deprivation_areas_sql = """
        SELECT DISTINCT msoa11cd FROM area_lookup JOIN deprivation ON lsoa_code = lsoa11cd
        WHERE msoa11cd IS NOT NULL"""
    income_df = areas.impute_area_income(spark, untidy_extract).dropna(
        subset="total_income"
    )
    assert to_multiset(income_df.select("msoa")) == to_multiset(
        fetch_rows(untidy_extract, deprivation_areas_sql)
    )

    census_areas_sql = f"""
        SELECT geography_code FROM census_rows
        WHERE file_name IN {areas.CLUSTER_FILES} AND cells[1] > 0 GROUP BY 1 HAVING count(*) = 3"""
    clusters_df = areas.area_clusters(spark, untidy_extract).where(
        "cluster BETWEEN 0 AND 7"
    )
    assert to_multiset(clusters_df.select("oa")) == to_multiset(
        fetch_rows(untidy_extract, census_areas_sql)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1.0, True), (None, True)]], ids=["none", "all alike"]
)
def test_risk_model_handles_empty_or_single_class_training_data(table, rows):
    model = models.fit_risk_model(table("x double, ill boolean", *rows), ["x"], "ill")
    risks = models.score_risk(model, table("x double", (None,), (5.0,))).collect()
    assert all(0 < row.risk < 1 for row in risks)


def test_risk_scoring_works_after_session_uses_observation(spark):
    df = spark.range(40).selectExpr("double(id) AS x", "id >= 20 AS ill")
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 40}
    scored = models.score_risk(models.fit_risk_model(df, ["x"], "ill"), df).collect()
    assert len(scored) == 40 and all((row.risk > 0.5) == row.ill for row in scored)
