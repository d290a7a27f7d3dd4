"""Verify that slicing and salting are stable under partial task retries, as after executor loss."""

import pytest

from dialtally.catalog import discover_jobs
from tests.comparing import assert_survives_shuffle_output_loss


@pytest.mark.parametrize("name", ["agent_dry_spells", "repeated_set_claims"])
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, cluster_like, awkward_dir, name
):
    assert_survives_shuffle_output_loss(
        spark, lambda: discover_jobs()[name](spark, awkward_dir)
    )
