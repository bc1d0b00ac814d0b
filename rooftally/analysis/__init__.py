"""Tables for analysts, built from the same observations and history as the dashboards."""
