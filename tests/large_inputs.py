"""Helpers for exercising the large-input code paths with small synthetic tables."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from shelfcast.operators import sizing
from tests.builders import (
    make_arrow_table,
    date_at,
    timestamp_at,
    make_sale,
    make_sales_rows,
    seasonal,
)

DEMANDS = {key: seasonal(300, key) for key in range(4)}
N_SALES_ROWS = 4 * 300


def write_input_tables(data_dir: Path) -> str:
    history = [{"ds": str(date_at(i)), "demand": v} for i, v in enumerate(seasonal(40))]
    tables = {
        "raw_sales": [
            *make_sales_rows(DEMANDS, start=-150),
            make_sale(1, 3, None),
            make_sale(2, 5, 4, 120),
        ],
        "job_runs": [
            (1, "training", timestamp_at(100)),
            (2, "training", timestamp_at(200)),
        ],
        "forecast_requests": [
            (1, 1, timestamp_at(200), json.dumps({"history": history, "horizon": 3}))
        ],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def configure_task_waves(spark, monkeypatch, data_dir: str, n_waves: int) -> int:
    """Patch BYTES_PER_TASK so raw_sales needs `n_waves` task waves, and return the task count."""
    n_tasks = n_waves * spark.sparkContext.defaultParallelism
    size_bytes = Path(data_dir, "raw_sales.parquet").stat().st_size
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", size_bytes / (n_tasks - 0.1))
    return n_tasks
