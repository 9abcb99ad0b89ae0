"""Tests for the corpus operators. All texts, pages and chats built here are synthetic."""
