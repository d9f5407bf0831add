"""Fault injection helpers that simulate a job crashing between two writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillhouse.schemas import Table
from tillhouse.sources.warehouse import Warehouse


@contextmanager
def stopped_before(table: Table, after_successes: int = 0) -> Iterator[None]:
    """Inject and expect a failure after the job writes `table` but before it publishes it."""
    publish = Warehouse._publish
    published_states = []

    def publish_or_fail(warehouse, current_table, state):
        if current_table == table:
            if len(published_states) == after_successes:
                raise RuntimeError("stopped by the test")
            published_states.append(state)
        publish(warehouse, current_table, state)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "_publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stopped_while_publishing(table: Table) -> Iterator[None]:
    """Inject and expect a failure after the job registers a load but before it updates the view."""
    publish_view = Warehouse.publish_view

    def publish_or_fail(warehouse, name, query):
        if name == table.name:
            raise RuntimeError("stopped by the test")
        publish_view(warehouse, name, query)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "publish_view", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
