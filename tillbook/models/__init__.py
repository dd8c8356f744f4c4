"""Sales models: cancellation risk, branch segments, menu recommendations and price elasticity."""
