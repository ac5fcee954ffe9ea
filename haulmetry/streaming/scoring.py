"""Score the live truck stream with the fault classifier."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, unix_seconds

from haulmetry.functions.times import DAY
from haulmetry.ml.classifiers import fit_logistic, score, filter_training_rows
from haulmetry.ml.store import ModelStore
from haulmetry.operators.truck_messages import decode_readings
from haulmetry.schemas import LOG_POSITION, MEASURE_FIELDS
from haulmetry.sources.tables import BatchId, Table
from haulmetry.streaming.outputs import to_console, to_handler, to_table
from haulmetry.streaming.runner import StreamRunner

SCORED_MESSAGES_SCHEMA = (
    "log_partition bigint, log_offset bigint, truck_id bigint, distance_covered double, engine_speed double, "
    "fuel_consumed double, probability double, prediction int"
)
VERSIONED_SCORES_SCHEMA = f"{SCORED_MESSAGES_SCHEMA}, model_version int"

_MESSAGE_COLUMNS = (*LOG_POSITION, "truck_id", *MEASURE_FIELDS)


def classify_stream(
    labelled: DataFrame,
    messages: DataFrame,
    runner: StreamRunner,
    scores: Table | None = None,
) -> None:
    """Fit the logistic classifier on stored rows, then write stream scores to the console and, if given, ``scores``.

    The model is saved with the checkpoint, so a resumed stream reuses it.
    """
    model = ModelStore(runner.spark, f"{runner.checkpoint}/models").load_or_fit(
        1, lambda: fit_logistic(labelled)
    )
    runner.run(
        to_console(
            "scores",
            score(model, decode_readings(messages).select(*_MESSAGE_COLUMNS)),
            scores,
        )
    )


def refit_and_score(
    messages: DataFrame,
    labelled: DataFrame,
    examples: Table,
    models: ModelStore,
    scores: Table,
    runner: StreamRunner,
    period_days: int = 3,
    memory: int = 10,
) -> None:
    """Store training examples from the ``labelled`` inspection stream and score each message with its period's model.

    Periods last ``period_days`` and are numbered from the Unix epoch. A message's broker timestamp determines its
    period, whose number is the ``model_version``. Each model is fitted once, on first use, on the examples then
    available for the preceding ``memory`` periods. This prevents leakage of future labels and keeps the training cost
    from growing as the stream runs. If those periods have no examples, messages are written unscored.
    """
    runner.pin("periods", (period_days, memory))
    period_models = _PeriodModelStore(examples, models, period_days * DAY, memory)

    def score_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not scores.holds(batch_id):
            scores.append(period_models.score(batch_df), batch_id)

    runner.run(
        to_handler(
            "scores",
            decode_readings(messages).select(*_MESSAGE_COLUMNS, "broker_ts"),
            score_batch,
        ),
        upstream=[to_table("examples", filter_training_rows(labelled), examples)],
    )


@dataclass
class _PeriodModelStore:
    """Loads or fits one model per period of ``seconds``, caching the most recently used model."""

    examples: Table
    store: ModelStore
    seconds: int
    memory: int
    _loaded: dict[int, PipelineModel | None] = field(default_factory=dict)

    def score(self, messages: DataFrame) -> DataFrame:
        """Score each message with its period's model. The result matches ``VERSIONED_SCORES_SCHEMA``."""
        period_expr = floor(unix_seconds("broker_ts") / self.seconds).cast("int")
        versioned_messages = messages.select(
            *_MESSAGE_COLUMNS, period_expr.alias("model_version")
        )
        scores = messages.sparkSession.createDataFrame(
            [], VERSIONED_SCORES_SCHEMA
        ).limit(0)
        # Periods come from broker timestamps, so the number collected is bounded by the backlog's time span.
        for (period,) in sorted(
            versioned_messages.select("model_version").distinct().collect()
        ):
            model = self._loaded.get(period) or self.store.load_or_fit(
                period, partial(self._fit, period)
            )
            self._loaded = {period: model}
            period_messages = versioned_messages.filter(col("model_version") == period)
            period_scores = (
                period_messages.drop("model_version")
                if model is None
                else score(model, period_messages)
            )
            scores = scores.unionByName(period_scores, allowMissingColumns=True)
        return scores

    def _fit(self, period: int) -> PipelineModel | None:
        if not self.examples.exists():
            return None
        start, end = (
            timestamp_seconds(lit(bound * self.seconds))
            for bound in (period - self.memory, period)
        )
        training_df = self.examples.read().filter(
            (col("reading_ts") >= start) & (col("reading_ts") < end)
        )
        return None if training_df.isEmpty() else fit_logistic(training_df)
