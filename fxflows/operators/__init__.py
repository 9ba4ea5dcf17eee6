"""DataFrame-to-DataFrame operators: staging, star schema, marts, rates,
indicators, data checks and report views."""
