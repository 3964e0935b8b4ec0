"""DataFrame-to-DataFrame building blocks.

``views`` places orders, lines, payments and reviews at the buyer; ``indicators``
groups them by state, city, category and payment type; ``scorecards`` joins
indicators into wide rows; ``segmentation`` scales and clusters category profiles;
``sampling`` draws seeded samples; ``regression`` fits and scores linear models.
"""
