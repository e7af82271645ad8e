"""A fake Kafka connector that mimics the real options and columns without needing a broker.

``kafka.bootstrap.servers`` points to a directory, where each file is a single-partition topic.
"""

import pickle
import sys
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeKafkaConnector(DataSource):
    def schema(self):
        return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

    def reader(self, schema):
        return _Reader(self._log("subscribe"))

    def simpleStreamReader(self, schema):
        return _BrokerStreamReader(
            self._log("subscribe"), self.options["startingOffsets"]
        )

    def writer(self, schema, overwrite):
        return _BrokerWriter(self._log("topic"))

    def _log(self, topic_option):
        return Path(self.options["kafka.bootstrap.servers"], self.options[topic_option])


def _read_records(log_path: Path) -> list[tuple]:
    records = pickle.loads(log_path.read_bytes()) if log_path.exists() else []
    return [
        (*record, 0, offset, datetime(2024, 1, 1))
        for offset, record in enumerate(records)
    ]


@dataclass
class _Reader(DataSourceReader):
    log: Path

    def read(self, partition):
        return iter(_read_records(self.log))


@dataclass
class _BrokerStreamReader(SimpleDataSourceStreamReader):
    log: Path
    starting_offsets: str

    def initialOffset(self):
        return {
            "next": {"earliest": 0, "latest": len(_read_records(self.log))}[
                self.starting_offsets
            ]
        }

    def read(self, start):
        records = _read_records(self.log)
        return iter(records[start["next"] :]), {"next": len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(_read_records(self.log)[start["next"] : end["next"]])


@dataclass
class _BrokerCommitMessage(WriterCommitMessage):
    records: list[tuple]


@dataclass
class _BrokerWriter(DataSourceWriter):
    log: Path

    def write(self, iterator):
        return _BrokerCommitMessage([(row.key, row.value) for row in iterator])

    def commit(self, messages):
        existing = [record[:2] for record in _read_records(self.log)]
        temp_path = self.log.with_suffix(".draft")
        temp_path.write_bytes(
            pickle.dumps(existing + [r for msg in messages for r in msg.records])
        )
        temp_path.replace(self.log)
