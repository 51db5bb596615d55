"""Multi-step jobs: the warehouse build, the repair cycle, ad-hoc SQL and database copies."""
