"""Lazy query plans that define the warehouse dimensions and facts without writing them."""
