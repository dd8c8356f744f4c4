"""Stock planning: how much of each product a branch needs, and when to order it."""
