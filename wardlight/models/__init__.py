"""Statistical models of visits. Predictive models train before a cutoff date and score after it."""
