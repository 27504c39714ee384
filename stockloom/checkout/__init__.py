"""Checkout of open shopping bags against actual stock: pickup point selection, sourcing and stock allocation."""
