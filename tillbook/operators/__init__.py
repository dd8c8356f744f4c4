"""Skew-resistant DataFrame operators that avoid sending a hot key or large group to one task."""
