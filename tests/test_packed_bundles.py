from shelfcast.operators.packing import with_packed_forests
from shelfcast.operators.scoring import forecast_series
from tests.builders import (
    make_bundle,
    forest,
    make_df,
    make_linear_member,
    seasonal,
    series,
    make_stump,
    collect_sorted_tuples,
)
from tests.compare import assert_tables_equal

FOREST_MEMBER = forest(make_stump(0, 50.0, 1.0, 2.0), [{"leaf_value": 7.0}], weight=0.5)


def test_packed_and_unpacked_bundles_produce_same_forecasts_and_errors(spark):
    member_lists = [
        [make_linear_member([0.1] * 10), FOREST_MEMBER],
        [FOREST_MEMBER, FOREST_MEMBER],
        [forest()],
        [],
        None,
        [None],
    ]
    bundles_df = make_df(
        spark,
        "model_bundles",
        [make_bundle(i, i, members) for i, members in enumerate(member_lists)],
    )
    daily_df = series(spark, {key: seasonal(40, key) for key in range(7)})
    packed_df = with_packed_forests(bundles_df)
    assert "trees:array<binary>" in packed_df.schema.simpleString()
    assert_tables_equal(
        forecast_series(daily_df, packed_df), forecast_series(daily_df, bundles_df)
    )
