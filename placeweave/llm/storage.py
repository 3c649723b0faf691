"""Intermediate tables in the cluster's shared folder."""

from placeweave.worktables import WorkTables

__all__ = ["WorkTables"]
