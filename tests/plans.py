"""Record the physical plans of a query's intermediate writes, checkpoints and streams."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.comparison import get_physical_plan

# Plans are grouped by this session config value, which a stream propagates to its micro-batches.
LABEL_KEY = "spark.cambista.test.label"


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[dict[str, list[str]]]:
    plans = defaultdict(list)
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    original_await_termination = StreamingQuery.awaitTermination

    def record_plan(df):
        plans[df.sparkSession.conf.get(LABEL_KEY, "")].append(get_physical_plan(df))
        return df

    def await_and_record_plan(query):
        original_await_termination(query)
        label = query._jsq.sparkSession().conf().get(LABEL_KEY, "")
        plans[label].append(query._jsq.explainInternal(False))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        )
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        patch.setattr(StreamingQuery, "awaitTermination", await_and_record_plan)
        yield plans
