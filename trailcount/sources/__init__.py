"""Typing of landed raw tables: counter exports, weather feed, parking payloads, uploads."""
