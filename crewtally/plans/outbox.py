"""An outbox of JSON documents for pull-based gateways."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewtally.functions.columns import alias_columns
from crewtally.operators.notifications import DEFAULT_CHANNEL, Channel, event_json


class Outbox:
    """``<warehouse>/outbox/report_date=<date>``: UTF-8 text files in JSON Lines format."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        report_date: date,
        channel: Channel = DEFAULT_CHANNEL,
    ):
        self.spark = spark
        self.channel = channel
        self.path = f"{warehouse}/outbox/report_date={report_date.isoformat()}"

    def write(self, events: DataFrame, event_time: datetime) -> None:
        """Overwrite the report date's partition with ``events``, leaving other dates unchanged."""
        documents = events.select(event_json(event_time, self.channel))
        documents.write.mode("overwrite").text(self.path)

    def read(self) -> DataFrame:
        """Return each stored document as ``event_json``, with its recipient and deep link."""
        link_path = f"$.eventData['{self.channel.event_name}'].custom.deeplink"
        return self.spark.read.text(self.path).select(
            *alias_columns(
                employee_id="from_json(value, 'userIds array<string>').userIds[0]",
                deeplink=F.get_json_object("value", link_path),
                event_json="value",
            )
        )
