"""Dashboard datasets derived from the marts. Visualization is left to a BI tool.

Window functions here run over rows already aggregated by cohort, channel or tier.
"""
