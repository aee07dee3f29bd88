"""Report stages: filtering, grouping by period, ranking, period-over-period comparison and presentation."""
