from tests.expected.values import members, parse, latest_by_key, text


def attribute_rows(landing):
    for key, row in latest_by_key(
        landing.rows("plant_objects"), lambda row: (row["kind"], row["webid"])
    ).items():
        for name, value in members(parse(row["attributes"])).items():
            yield *key, "attributes", name, text(value)
        links = {
            link["rel"]: link["href"]
            for link in row["links"] or ()
            if link and None not in link.values()
        }
        yield from ((*key, "links", rel, href) for rel, href in links.items())
