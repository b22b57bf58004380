"""The sales warehouse: from CRM events through a star schema to funnel and year-over-year marts."""
