"""Intermediate tables in the shared folder."""

from stakeflow.sources.stored import shuffles_removed, stored, stored_by

__all__ = ["shuffles_removed", "stored", "stored_by"]
