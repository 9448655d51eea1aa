"""CLI commands. Each uses its function name as the command name and its docstring as help text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from jamgauge.analytics import feeds
from jamgauge.cli.arguments import (
    THRESHOLD_OPTIONS,
    MAX_DISPLAY_ROWS,
    STREAM_OPTIONS,
    TREND_OPTIONS,
    Run,
)
from jamgauge.functions import clock
from jamgauge.jobs import dashboard as dashboard_job
from jamgauge.jobs import derived, history
from jamgauge.models import (
    calibration,
    day_types,
    imputation,
    incidents,
    jam_duration,
    next_hour,
)
from jamgauge.operators.csv_records import split_files
from jamgauge.plans import catalog
from jamgauge.sources.table import Table
from jamgauge.sources.topic import open_topic
from jamgauge.streaming import (
    alerts,
    chains,
    csv_intake,
    delivery,
    ingest,
    latest,
    sessions,
    windows,
)
from jamgauge.streaming.base import await_all
from jamgauge.streaming.replay import QuarantineReplay

# Maps each monitor name to its streaming job and the static input it requires, if any.
_MONITORS = {
    "quarantine": (ingest.Quarantine, None),
    "latest": (latest.LatestState, None),
    "snapshot": (latest.StoredSnapshot, "readings"),
    "dedupe": (latest.Deduplicator, None),
    "window-levels": (windows.WindowLevels, None),
    "area-speed": (windows.AreaSpeeds, "locations"),
    "worst-locations": (windows.WorstLocations, None),
    "neighbour-jams": (windows.NeighbourJams, "locations"),
    "delivery-lag": (delivery.DeliveryLag, None),
    "topic-health": (delivery.TopicHealth, None),
    "jam-sessions": (sessions.JamSessions, None),
    "silence-alerts": (sessions.SilenceAlerts, None),
    "level-alerts": (alerts.LevelAlerts, None),
    "baseline-alerts": (alerts.BaselineAlerts, "readings"),
}
_NEXT_HOUR_MODELS = {"speed": next_hour.SpeedForecast, "onset": next_hour.OnsetRisk}
_OTHER_MODELS = {
    "jam-duration": jam_duration.fit_and_test,
    "day-types": day_types.cluster_places,
    "imputation": imputation.impute,
}
_ALL_MODELS = (*_NEXT_HOUR_MODELS, *_OTHER_MODELS, "incidents")

Action = Callable[[Run], None]


class Command(NamedTuple):
    """A CLI command. `optional` options may be omitted; `names` lists first-argument choices."""

    action: Action
    options: Sequence[str]
    optional: Sequence[str]
    names: Sequence[str]


COMMANDS: list[Command] = []


def command(
    *options: str, optional: Sequence[str] = (), names: Iterable[str] = ()
) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        COMMANDS.append(Command(action, options, optional, list(names)))
        return action

    return register


@command("responses", "topic", "checkpoint", *STREAM_OPTIONS, *THRESHOLD_OPTIONS)
def produce(run: Run) -> None:
    """Convert landed service responses to messages and publish them to a topic."""
    topic = open_topic(run.args.topic)
    job = ingest.Producer(
        run.spark, run.args.checkpoint, topic, run.args.every, run.limits()
    )
    await_all(job.start(run.responses()))


@command("messages", "output", "checkpoint", *STREAM_OPTIONS, *THRESHOLD_OPTIONS)
def analyze(run: Run) -> None:
    """Validate and classify messages, and append them to a CSV folder."""
    args = run.args
    job = ingest.Analyzer(
        run.spark, args.checkpoint, args.output, args.every, run.limits()
    )
    await_all(job.start(run.messages()))


@command("csv", "locations", "output", *TREND_OPTIONS)
def dashboard(run: Run) -> None:
    """Run a full refresh of the dashboard tables from a CSV folder."""
    dashboard_job.refresh(
        run.csv_files(), run.locations(), run.args.output, trend=run.trend()
    )


@command("csv", "output", *STREAM_OPTIONS, *TREND_OPTIONS, optional=["locations"])
def live_dashboard(run: Run) -> None:
    """Update the dashboard tables incrementally, reading each CSV file once."""
    locations = run.locations() if run.args.locations else None
    job = csv_intake.LiveDashboard(run.spark, run.args.output, run.args.every)
    await_all(job.start(run.csv_stream(), locations, run.trend()))


@command(
    "messages",
    "csv",
    "locations",
    "output",
    *STREAM_OPTIONS,
    *THRESHOLD_OPTIONS,
    *TREND_OPTIONS,
)
def shared_dashboard(run: Run) -> None:
    """Run the analyzer and live dashboard on a shared folder that may contain other CSV files."""
    args = run.args
    inputs = (run.messages(), run.locations())
    chains.messages_to_dashboard(
        *inputs, args.csv, args.output, args.every, run.limits(), run.trend()
    )


@command("responses", "locations", "output", "source-option", *THRESHOLD_OPTIONS)
def flow_to_map(run: Run) -> None:
    """Run the producer, analyzer and map jobs in sequence."""
    chains.responses_to_map(
        run.responses(), run.locations(), run.args.output, run.limits()
    )


@command("responses", "locations", "output", "source-option", *THRESHOLD_OPTIONS)
def flow_to_alerts(run: Run) -> None:
    """Run the producer, analyzer, level alert and map jobs with the same thresholds."""
    chains.responses_to_alerts(
        run.responses(), run.locations(), run.args.output, run.limits()
    )


@command(
    "messages",
    "output",
    *STREAM_OPTIONS,
    *THRESHOLD_OPTIONS,
    optional=["readings", "locations"],
    names=_MONITORS,
)
def monitor(run: Run) -> None:
    """Run a monitoring job on the message stream."""
    job, required_input = _MONITORS[run.args.name]
    static_inputs = [getattr(run, required_input)()] if required_input else []
    job = job(run.spark, run.args.output, run.args.every, run.limits())
    await_all(job.start(run.messages(), *static_inputs))


@command("folder", "topic", "output", *THRESHOLD_OPTIONS)
def replay_quarantine(run: Run) -> None:
    """Repair messages from the quarantine monitor and publish each to a topic once."""
    job = QuarantineReplay(
        run.spark, run.args.output, open_topic(run.args.topic), run.limits()
    )
    await_all(job.start(ingest.Quarantine(run.spark, run.args.folder).result()))


@command("folder", optional=["output"], names=_MONITORS)
def result(run: Run) -> None:
    """Print or export a monitor's current output, even while it is running."""
    job_class, _ = _MONITORS[run.args.name]
    run.deliver(job_class(run.spark, run.args.folder).result())


@command("csv", "output", *STREAM_OPTIONS)
def compact(run: Run) -> None:
    """Ingest new CSV files into a typed archive."""
    job = csv_intake.CsvArchive(run.spark, run.args.output, run.args.every)
    await_all(job.start(run.csv_stream()))


@command("csv", optional=["output"])
def audit(run: Run) -> None:
    """Audit every file in a CSV folder."""
    run.deliver(feeds.audit_csv_files(split_files(run.csv_files(with_empty=True))))


@command("readings", "csv", "output")
def merge(run: Run) -> None:
    """Upsert a CSV folder into a keyed history, initialized from the readings on the first run."""
    table = history.KeyedHistory(run.spark, run.args.output)
    table.load(run.readings())
    table.merge(run.csv_files())


@command("readings", "output")
def dedupe(run: Run) -> None:
    """Write the history deduplicated by location and event time."""
    history.deduplicate(run.readings(), run.args.output)


@command("readings", "locations", "output")
def repair(run: Run) -> None:
    """Write the history with misspelled names and invalid values corrected."""
    history.repair(run.readings(), run.locations(), run.args.output)


@command("readings", "output", *THRESHOLD_OPTIONS)
def reclassify(run: Run) -> None:
    """Recompute historical congestion levels with the given thresholds and log the changes."""
    history.reclassify(run.readings(), run.args.output, run.limits())


@command("readings", "output", "keep-hours")
def expire(run: Run) -> None:
    """Split the history into retained and archived readings."""
    history.expire(run.readings(), run.args.output, run.args.keep_hours * clock.HOUR)


@command("readings", "output", "days")
def rollup(run: Run) -> None:
    """Write or update the hourly statistics."""
    derived.write_hourly_rollup(run.readings(), run.args.output, run.args.days)


@command("readings", "output")
def sketch(run: Run) -> None:
    """Update hourly sketches of reporting and congested locations and print the latest counts."""
    estimates = derived.count_distinct_locations(run.readings(), run.args.output)
    estimates.orderBy("period_start", "period", ascending=False).show(MAX_DISPLAY_ROWS)


@command("readings", "output")
def freeflow(run: Run) -> None:
    """Write the version history of each location's free-flow speed."""
    derived.write_freeflow_versions(run.readings(), run.args.output)


@command("readings", "topic", "since", "compress")
def replay(run: Run) -> None:
    """Publish the history as messages."""
    derived.replay(run.readings(), open_topic(run.args.topic), run.args.compress)


@command("readings", *TREND_OPTIONS, optional=["output"])
def trend(run: Run) -> None:
    """Compute the trend chart from the history."""
    run.deliver(run.trend().of_history(run.readings()))


@command(
    "readings",
    "output",
    "since",
    optional=["locations", "incidents"],
    names=_ALL_MODELS,
)
def train(run: Run) -> None:
    """Fit a model and save it with its report and `predictions` table."""
    model_name = run.args.name
    output_path = run.args.output
    if model_name in _NEXT_HOUR_MODELS:
        predictions = _NEXT_HOUR_MODELS[model_name](
            run.spark, output_path
        ).fit_and_test(run.readings())
    elif model_name in _OTHER_MODELS:
        predictions = _OTHER_MODELS[model_name](run.readings(), output_path)
    else:
        predictions = incidents.detect(
            run.readings(), run.locations(), run.incidents(), output_path
        )
    Table(run.spark, f"{output_path}/predictions").replace(predictions)


@command("readings", "model", "since", optional=["output"], names=_NEXT_HOUR_MODELS)
def predict(run: Run) -> None:
    """Use a saved model to make next-hour predictions for each hour of recent readings."""
    run.deliver(
        _NEXT_HOUR_MODELS[run.args.name](run.spark, run.args.model).predict(
            run.readings()
        )
    )


@command("readings", "since", optional=["output"])
def calibrate(run: Run) -> None:
    """Learn speed and ratio thresholds for each location."""
    run.deliver(calibration.calibrate(run.readings()))


@command("data", optional=["output"], names=catalog.all_queries())
def query(run: Run) -> None:
    """Run a named query on a data folder."""
    run.deliver(catalog.all_queries()[run.args.name](run.spark, run.args.data))


@command("table")
def show(run: Run) -> None:
    """Print the first rows of a job's output table."""
    Table(run.spark, run.args.table).read().show(MAX_DISPLAY_ROWS, truncate=False)


@command("table")
def unused(run: Run) -> None:
    """List a table's folders that its current version does not reference. Deletes nothing."""
    for path in Table(run.spark, run.args.table).unused_paths():
        print(path)
