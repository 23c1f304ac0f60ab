"""Composed plans: analytic views, dashboard reports, load monitoring and the stored load."""
