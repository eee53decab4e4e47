"""Per-task set-up and tear-down around a row transformation.

Some transformations need a resource - a client, a model, a lookup file -
opened once per task rather than per row.  ``map_with_lifecycle`` runs
``setup`` once before a task's first batch and ``teardown`` once after its
last, also when the task fails, with Arrow batches in between.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

from emporia.session import ship_by_value


def map_with_lifecycle(df: DataFrame, setup: Callable[[], Any], fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                       teardown: Callable[[Any], None], schema: str | None = None) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema or df.schema)


ship_by_value(__name__)
