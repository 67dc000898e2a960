"""Incremental table updates that apply new and late-arriving data without a full rebuild."""
