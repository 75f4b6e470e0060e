"""Scheduler entry point for the sync. The handler is idempotent and safe to call at any time."""

from __future__ import annotations

import os
import shlex
from collections.abc import Callable
from datetime import datetime

from tallyhouse import cli
from tallyhouse.plans.sync import Status, Sync, utc_now
from tallyhouse.session import build_session

Handler = Callable[[object, object], dict[str, str]]

OPTIONS_VARIABLE = "TALLYHOUSE_SYNC_OPTIONS"

# Schedulers match on these status messages. Only a guarded sync can report INCOMPLETE.
STATUS_TEXTS = {
    Status.NO_SNAPSHOT: "No snapshot folders found",
    Status.ALREADY_LOADED: "Latest snapshot '{folder}' already processed",
    Status.INCOMPLETE: "Latest snapshot '{folder}' incomplete",
    Status.SUCCESS: "Success",
}


def make_handler(sync: Sync, clock: Callable[[], datetime] = utc_now) -> Handler:
    """Create a handler that runs the sync. The bucket contents determine what to load, so the event is ignored."""

    def handler(event: object = None, context: object = None) -> dict[str, str]:
        result = sync.run(clock())
        response = {"status": STATUS_TEXTS[result.status].format(folder=result.folder)}
        if result.status is Status.SUCCESS:
            response["latest_folder"] = result.folder
        return response

    return handler


def handle(event: object = None, context: object = None) -> dict[str, str]:
    """Run the sync using the ``sync`` command options in ``TALLYHOUSE_SYNC_OPTIONS``."""
    options = cli.parse(["sync", *shlex.split(os.environ[OPTIONS_VARIABLE])])
    sync = cli.build_sync(build_session(), options)
    return make_handler(sync, lambda: options.run_time or utc_now())(event, context)
