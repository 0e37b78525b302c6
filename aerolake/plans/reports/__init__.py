"""KPIs, analyses, views, BI extracts and dashboard metrics."""
