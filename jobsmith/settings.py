"""Job settings resolved as argument, then environment, then default."""

from __future__ import annotations

import os
from dataclasses import dataclass

DEFAULTS = {
    "bootstrap_servers": "localhost:9092",
    "topic": "jobs_topic",
    "output_path": "hdfs://namenode:9000/jobs/curated",
    "checkpoint_path": "hdfs://namenode:9000/jobs/checkpoints",
}

ENVIRONMENT = {
    "bootstrap_servers": "KAFKA_BOOTSTRAP_SERVERS",
    "topic": "KAFKA_TOPIC",
    "output_path": "HDFS_OUTPUT_PATH",
    "checkpoint_path": "CHECKPOINT_LOCATION",
}


@dataclass(frozen=True)
class StreamSettings:
    bootstrap_servers: str
    topic: str
    output_path: str
    checkpoint_path: str
    trigger: str = "30 seconds"
    max_rows_per_trigger: int | None = None


def resolve(name: str, value: str | None = None, env: dict | None = None) -> str:
    env = os.environ if env is None else env
    if value:
        return value
    return env.get(ENVIRONMENT[name]) or DEFAULTS[name]


def stream_settings(
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    output_path: str | None = None,
    checkpoint_path: str | None = None,
    trigger: str | None = None,
    max_rows_per_trigger: int | None = None,
    env: dict | None = None,
) -> StreamSettings:
    return StreamSettings(
        bootstrap_servers=resolve("bootstrap_servers", bootstrap_servers, env),
        topic=resolve("topic", topic, env),
        output_path=resolve("output_path", output_path, env),
        checkpoint_path=resolve("checkpoint_path", checkpoint_path, env),
        trigger=trigger or StreamSettings.trigger,
        max_rows_per_trigger=max_rows_per_trigger,
    )
