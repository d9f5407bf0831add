"""Demand and taste models, each trained on an earlier period and evaluated on a later one."""
