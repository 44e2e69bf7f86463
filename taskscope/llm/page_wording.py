"""Wording of the parts of a web page, in English, German, French and Spanish, one example a line."""

NOTICE = """
We use cookies to give you the best experience. Accept all cookies or manage your preferences in the cookie settings.
This website uses cookies. By continuing to browse this site you agree to our use of cookies and our privacy policy.
We and our partners store and access personal data on your device. You can withdraw your consent at any time.
Accept all
Reject all
Manage cookie preferences
Your browser is out of date. Please update your browser or enable JavaScript to view this site.
You have reached your limit of free articles this month. Subscribe or log in to continue reading.
Please turn off your ad blocker to continue.
By clicking agree you consent to our terms of use and privacy policy.
Wir verwenden Cookies, um Ihnen die beste Nutzung unserer Website zu bieten. Alle Cookies akzeptieren oder Einstellungen ändern.
Diese Website verwendet Cookies. Mit der Nutzung stimmen Sie unserer Datenschutzerklärung zu.
Sie können Ihre Einwilligung jederzeit widerrufen.
Nous utilisons des cookies pour améliorer votre expérience. Accepter tous les cookies ou gérer vos préférences.
En poursuivant votre navigation sur ce site, vous acceptez notre politique de confidentialité.
Utilizamos cookies para mejorar su experiencia. Aceptar todas las cookies o configurar sus preferencias.
Si continúa navegando en este sitio, acepta nuestra política de privacidad.
"""
ADVERT = """
Advertisement
Sponsored content: buy now and save up to 50% with free shipping on your first order.
Advertisement: cheap flights and hotels, book today for the best price.
Shop our summer sale. Limited time offer, click here to order online.
Paid promotion. Get your free quote now and start saving on your insurance today.
Special offer: buy one, get one free. Use the discount code at checkout.
Download our app now and get a free trial for 30 days. No credit card required.
Sign up for our newsletter and get the latest deals in your inbox every week.
Subscribe to our newsletter. Enter your email address.
Cheap watches, shoes and bags, best deals online.
Anzeige
Anzeige: jetzt kaufen und bis zu 50 % sparen, kostenloser Versand für Ihre erste Bestellung.
Jetzt unseren Newsletter abonnieren und keine Angebote mehr verpassen.
Publicité
Publicité : achetez maintenant et profitez de la livraison gratuite et de nos offres spéciales.
Abonnez-vous à notre newsletter et recevez nos meilleures offres.
Publicidad
Publicidad: compre ahora y ahorre con envío gratis y nuestras ofertas especiales.
Suscríbase a nuestro boletín y reciba las mejores ofertas.
"""
COMMENT = """
Great article, thanks for sharing! I totally agree with you.
Thanks for this post, it helped me a lot. Keep up the good work!
I disagree with the author, this article is nonsense lol.
Anonymous says: I had the same problem, does anyone know how to fix it?
Posted by guest 3 hours ago. Reply. Like. Report comment.
Nice post! Please check out my blog too.
12 comments. Log in to leave a comment. Your email address will not be published.
Reply to this comment
@user you are wrong, imho, read the article again.
Leave a reply
Toller Artikel, danke fürs Teilen! Ich stimme dir völlig zu.
Kommentar schreiben. Antworten. Vor 3 Stunden von Gast.
Merci pour cet article, je suis tout à fait d'accord avec toi !
Laisser un commentaire. Répondre. Il y a 3 heures.
Gracias por compartir, muy buen artículo, estoy de acuerdo contigo.
Deja un comentario. Responder. Hace 3 horas.
"""
MENU = """
Home
About us
Contact us
Log in
Register
Search
Skip to main content
Terms of use
Privacy policy
Share on Facebook
Share on Twitter
Read more
Related articles
You may also like
Most read
Previous article
Next article
Back to top
Sitemap
Copyright 2024. All rights reserved.
Follow us on Instagram and Facebook
Tags: news, sport, travel
Startseite
Über uns
Kontakt
Anmelden
Impressum und Datenschutz
Alle Rechte vorbehalten.
Weiterlesen
Das könnte Sie auch interessieren
Accueil
Mentions légales
Se connecter
Tous droits réservés.
Lire la suite
Inicio
Aviso legal
Iniciar sesión
Todos los derechos reservados.
Leer más
"""
PROSE = """
The bridge was closed for most of the winter while engineers repaired the damage that the flood had left on its piers.
She had lived in the same house since the end of the war, and she knew every family in the street by name.
The study followed two thousand people for ten years and found that those who walked every day slept better than the others.
Bake the cookies for twelve minutes, until the edges are brown, and let them cool on a rack before you serve them.
The minister said in a comment to reporters that the new law would not be changed before the election.
In the nineteenth century the town grew quickly, because the railway brought workers and goods from the coast.
When the price of wheat fell again in the autumn, many farmers sold their land and moved to the city.
The company, which makes parts for cars, said on Monday that it will open a second factory next year.
He wrote to his brother that the mountains were higher than he had thought, and that the snow never melted.
A cell stores energy in small molecules and uses them when it has to build proteins or move.
The team lost the first match but won the next three, with two goals by a player who is only nineteen.
Water boils at a lower temperature on a mountain, so it takes longer to cook rice there.
Courts have to decide whether an agreement about personal data is valid if nobody has read it.
There are several ways to solve this equation; the easiest is to write it as a product of two terms.
It was not for them to say what had been done with the rest of it, or by whom, but all of us had our own idea.
If you ask me, this is what we should do first, and after that there is more time for your other plans.
What do we know about how they got there, and why did so few of them come back?
Für ihn war es kein Problem, zu Fuß zu gehen, und mit der Zeit wurde auch der Weg nach Hause kürzer.
Was sie sich von dem Treffen erhofft hatten, ist nicht bekannt, aber alle kamen bis zum Abend wieder.
Wir wissen nicht, ob Sie oder Ihre Eltern das noch für möglich halten, es ist aber so.
Die Brücke war fast den ganzen Winter gesperrt, weil das Hochwasser die Pfeiler beschädigt hatte.
Sie lebte seit dem Ende des Krieges in demselben Haus und kannte jede Familie in der Straße.
Im neunzehnten Jahrhundert wuchs die Stadt schnell, denn die Eisenbahn brachte Arbeiter und Waren von der Küste.
Der Minister sagte, dass das neue Gesetz vor der Wahl nicht mehr geändert wird.
Pour lui, ce n'est pas un problème mais une chance que les autres n'ont pas vue, ou qu'ils ont laissée passer.
La plupart des gens sont venus avec leurs enfants pour voir ce que nous avions fait de la place et des rues.
Vous ne savez pas si votre père est parti en train ou à pied, et il ne le dira à personne.
Le pont est resté fermé presque tout l'hiver, parce que la crue avait endommagé ses piles.
Elle vivait dans la même maison depuis la fin de la guerre et connaissait toutes les familles de la rue.
Au dix-neuvième siècle, la ville a grandi très vite grâce au chemin de fer.
Para ellos no se trata de un problema, sino de algo que los demás no han visto o que no quieren ver con sus ojos.
No se sabe si su padre salió por la puerta o por la ventana, pero a las tres ya no estaba en la casa.
Lo que más le gusta a la gente del pueblo es que todas las calles dan al mar y se puede ir a pie.
El puente estuvo cerrado casi todo el invierno porque la crecida había dañado los pilares.
Ella vivía en la misma casa desde el final de la guerra y conocía a todas las familias de la calle.
En el siglo diecinueve la ciudad creció muy rápido gracias al ferrocarril.
"""
# Everything that is not part of an article, by kind.
AROUND_WORDS = tuple(tuple(t.strip().splitlines()) for t in (NOTICE, ADVERT, COMMENT, MENU))
PROSE_WORDS = tuple(PROSE.strip().splitlines())
