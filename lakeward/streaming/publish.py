"""Records as keyed JSON messages with attributes, delivered to a message topic or,
where no broker is configured, to JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}


def as_messages(df: DataFrame, topic_name: str, key_column: str | None,
                message_attributes: dict[str, str] | None = None) -> DataFrame:
    """``topic, key, value, attributes``: the value is a JSON object of the row's
    non-null columns; attributes are the same map on every message."""
    attrs = F.create_map(*[x for k, v in (message_attributes or {}).items() for x in (F.lit(k), F.lit(v))]) \
        if message_attributes else F.create_map().cast("map<string,string>")
    key = F.col(key_column).cast("string") if key_column else F.lit(None).cast("string")
    return df.select(F.lit(topic_name).alias("topic"), key.alias("key"),
                     F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_OPTIONS).alias("value"),
                     attrs.alias("attributes"))


def deliver(messages: DataFrame, path: str | None = None, kafka_options: dict[str, str] | None = None) -> None:
    """Send messages to Kafka when ``kafka_options`` name the brokers, else write them as
    JSON lines under ``path``. Attributes travel as Kafka headers."""
    if kafka_options:
        headers = F.transform(F.map_entries("attributes"),
                              lambda e: F.struct(e["key"].alias("key"), e["value"].cast("binary").alias("value")))
        out = messages.select("topic", "key", "value", headers.alias("headers"))
        writer = out.write.format("kafka")
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if path is None:
        raise ValueError("either a path or Kafka options are needed")
    messages.write.mode("overwrite").json(path)
