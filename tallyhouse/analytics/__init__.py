"""Analyses not covered by the data marts, computed from staging or fact tables."""
