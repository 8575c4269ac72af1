"""Landing-page A/B test: visit log cleaning, significance testing and regression modelling."""
