"""End-to-end job tests using reference SQL, brute-force implementations and holdout accuracy."""
