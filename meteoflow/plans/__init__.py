"""Logical plans: typed L1 views, marts, dashboard reports and the daily run."""
