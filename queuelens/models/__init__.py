"""Models trained on historical data. Predictive models are evaluated on a period after their training period."""
