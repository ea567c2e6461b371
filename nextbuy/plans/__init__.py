"""The jobs: refining, the store predictor and the category predictor."""
