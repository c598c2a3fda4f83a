"""Analytics reports, implemented as DataFrame transformations.

An ``actions`` argument is the clickstream, either raw or as stored by ``jobs.action_load``. A
``log`` argument is the activity log. Each function applies its own filter for valid rows.
"""
