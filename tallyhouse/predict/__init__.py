"""Predictive models: risk scoring, volume forecasting and anomaly detection."""
