"""Running totals and monthly leaders kept up to date as harvest files stream in."""

__all__ = [
]
