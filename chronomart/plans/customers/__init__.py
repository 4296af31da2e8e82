"""Customers: parties, master links, contacts and the phone mart."""
