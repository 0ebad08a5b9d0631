import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chanscope.sources.tables import SchemaMismatch, read_table


def test_declared_schema_is_checked_before_reading(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A drifted table made up for the test: reg_time missing, channel_id stored as text.
    pq.write_table(pa.table({"user_id": [1], "username": ["a"], "channel_id": ["7"]}),
                   os.path.join(folder, "game_users.parquet"))
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, folder, "game_users")
    assert "reg_time" in str(err.value) and "channel_id" in str(err.value)


def test_every_table_reads_with_its_schema(spark, root):
    for name in ("channels", "game_users", "play_logins", "game_payments", "game_roles",
                 "accounts", "addresses", "api_payloads", "entrant_lists", "scraped_pages",
                 "config_docs", "player_profiles"):
        assert read_table(spark, root, name).count() > 0
