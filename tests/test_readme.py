import re
from pathlib import Path

from tests.builders import make_df, make_sales_rows, seasonal, collect_sorted_tuples

README = Path(__file__).parents[1] / "README.md"


def test_readme_example_runs_with_composite_series_key(spark):
    (example,) = re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    sales_df = make_df(
        spark,
        "raw_sales",
        make_sales_rows({1: seasonal(200), 2: [4.0] * 200}, start=-100),
    )
    namespace = {
        "sales": sales_df.selectExpr(
            "*", "channel AS store", "string(series_id) AS product"
        )
    }
    exec(example, namespace)
    assert collect_sorted_tuples(namespace["drift"], "product", "dataset_drift") == [
        ("1", True),
        ("2", False),
    ]
    assert (
        collect_sorted_tuples(namespace["models"], "store", "n_train")
        == [("store", 172)] * 2
    )
