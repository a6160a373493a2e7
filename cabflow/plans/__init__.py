"""Multi-step batch jobs with table sinks: loads, rollup refreshes, quality and gated runs."""
