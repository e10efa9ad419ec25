"""Tests for the relational sink, using an embedded in-memory database that needs no server."""

from __future__ import annotations

import pytest
from quadrangle.schema import DIRECTORY
from quadrangle.sources.database import Database
from quadrangle.sources.warehouse import Warehouse
from tests.support import values


@pytest.fixture
def database(spark) -> Database:
    return Database.for_rehearsal(spark)


def test_deadlocked_upsert_is_retried_at_full_parallelism(
    spark, tables, database, monkeypatch
):
    directory_df = Warehouse(
        spark, tables(directory=[{"unitid": 1, "instnm": "A"}])
    ).read(DIRECTORY)
    original_send, attempts = Database._send, []

    def send_with_deadlock(self, spec, df):
        attempts.append(self.connections)
        if len(attempts) < 3:
            # Trigger a database error whose message resembles a real deadlock error.
            self.execute('DROP TABLE "deadlock"')
        original_send(self, spec, df)

    monkeypatch.setattr(Database, "_send", send_with_deadlock)
    database.create_table(DIRECTORY, directory_df)
    assert values(database.read(DIRECTORY)) == values(directory_df) and attempts == [
        8,
        8,
        8,
    ]
